-- uses: burn_metrics
SELECT report_id, project_id, date, cumulative_planned_usd, cumulative_actual_usd, burn_rate_pct
FROM burn_metrics
