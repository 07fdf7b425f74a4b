-- uses: burn_metrics, executive_summary
SELECT report_id, project_id, date, planned_daily_spend_usd, actual_daily_spend_usd, overrun_pct,
       health_score, latest.* EXCLUDE (kpi_project_id)
FROM burn_metrics
JOIN (SELECT COLUMNS('.*') AS "kpi_\0" FROM executive_summary) AS latest ON kpi_project_id = project_id
