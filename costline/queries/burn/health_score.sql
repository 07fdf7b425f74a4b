-- uses: burn_metrics
SELECT report_id, project_id, date, overrun_pct, shipping_delay_days, health_score
FROM burn_metrics
