-- uses: burn_metrics
SELECT report_id, project_id, date, burn_rate_pct, overrun_pct FROM burn_metrics
