-- The projects whose final overrun is predicted.
-- uses: burn_metrics, executive_summary
SELECT project_id, day(project_start_date) % 5 = 0 AS is_test,
       last(early.overrun_pct ORDER BY date, report_id) AS early_overrun,
       latest.overrun_pct AS final_overrun
FROM burn_metrics AS early JOIN executive_summary AS latest USING (project_id)
WHERE project_duration_days >= 60 AND days_elapsed <= 30 AND early.overrun_pct IS NOT NULL
GROUP BY ALL
