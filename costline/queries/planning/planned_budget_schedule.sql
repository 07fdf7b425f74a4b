-- uses: expand_project_calendar, tidy_catalogue
SELECT project_id, date, day_offset, progress,
       CASE WHEN progress >= 0.90 THEN 'Monitoring' WHEN progress >= 0.80 THEN 'Go-Live'
            WHEN progress >= 0.65 THEN 'UAT' WHEN progress >= 0.40 THEN 'Site Installation'
            WHEN progress >= 0.25 THEN 'Staging & Config'
            WHEN progress >= 0.10 THEN 'Hardware Procurement' ELSE 'Planning' END AS planned_phase,
       planned_daily_budget AS planned_daily_spend_usd,
       round_even(planned_daily_budget * 0.6 * 100, 0) / 100 AS hw_cost_planned_usd,
       round_even(planned_daily_budget * (day_offset + 1) * 100, 0) / 100 AS cumulative_planned_usd
FROM expand_project_calendar JOIN tidy_catalogue USING (project_id)
