-- Spend over plan for each project and day, from the reports with a positive plan.
-- uses: master_dataset
SELECT project_id, date, days_elapsed, project_duration_days,
       sum(actual_daily_spend_usd) / sum(planned_daily_spend_usd) AS ratio
FROM master_dataset WHERE planned_daily_spend_usd > 0 GROUP BY ALL
