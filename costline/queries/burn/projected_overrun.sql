-- uses: burn_metrics
SELECT report_id, project_id, date, total_planned_usd, projected_overrun_usd FROM burn_metrics
