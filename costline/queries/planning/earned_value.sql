-- uses: forecast_at_completion, accepted_reports
WITH finished AS (
    SELECT project_id, last((begins::DOUBLE + ends::DOUBLE) / 2 ORDER BY date, report_id) AS share
    FROM accepted_reports
    JOIN (VALUES ('Planning', 0.00, 0.10), ('Hardware Procurement', 0.10, 0.25),
                 ('Staging & Config', 0.25, 0.40), ('Site Installation', 0.40, 0.65),
                 ('UAT', 0.65, 0.80), ('Go-Live', 0.80, 0.90), ('Monitoring', 0.90, 1.00),
                 ('Closed', 1.00, 1.00)) AS phases(deployment_status, begins, ends)
    USING (deployment_status)
    GROUP BY project_id
)
SELECT project_id, as_of_date, total_budget_usd, spent_usd,
       round_even(total_budget_usd * pct_timeline_elapsed * 100, 0) / 100 AS planned_value_usd,
       round_even(total_budget_usd * share * 100, 0) / 100 AS earned_value_usd,
       earned_value_usd / nullif(spent_usd, 0) AS cost_performance,
       earned_value_usd / nullif(planned_value_usd, 0) AS schedule_performance
FROM forecast_at_completion LEFT JOIN finished USING (project_id)
