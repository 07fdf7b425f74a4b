-- uses: burn_metrics, alert_log
SELECT report_id, project_id, date, planned_daily_spend_usd, actual_daily_spend_usd,
       fact.overrun_pct, fact.health_score,
       critical.alert_date AS critical_alert_date, critical.overrun_pct AS critical_overrun_pct,
       critical.overrun_usd AS critical_overrun_usd,
       warning.alert_date AS warning_alert_date, warning.overrun_pct AS warning_overrun_pct,
       warning.overrun_usd AS warning_overrun_usd
FROM burn_metrics AS fact
LEFT JOIN (FROM alert_log WHERE alert_type = 'CRITICAL') AS critical USING (project_id)
LEFT JOIN (FROM alert_log WHERE alert_type = 'WARNING') AS warning USING (project_id)
