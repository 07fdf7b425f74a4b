-- Each project's last fact row of each day.
-- uses: burn_metrics
SELECT * FROM burn_metrics QUALIFY report_id = max(report_id) OVER (PARTITION BY project_id, date)
