-- uses: burn_metrics
SELECT report_id, project_id, date, overrun_pct, is_critical_overrun, is_warning_overrun
FROM burn_metrics
