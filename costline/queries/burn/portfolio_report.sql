-- uses: burn_metrics, alert_log, executive_summary
SELECT 'fact_daily_telemetry' AS table_name, count(*) AS row_count,
       count(DISTINCT project_id) AS project_count,
       count(*) FILTER (is_critical_overrun) AS critical_rows,
       count(*) FILTER (is_warning_overrun) AS warning_rows,
       coalesce(sum(actual_daily_spend_usd::DECIMAL(28, 6)), 0)::DOUBLE AS control_total_usd
FROM burn_metrics
UNION ALL
SELECT 'dim_alert_log', count(*), count(DISTINCT project_id),
       count(*) FILTER (alert_type = 'CRITICAL'), count(*) FILTER (alert_type = 'WARNING'),
       coalesce(sum(overrun_usd::DECIMAL(28, 6)), 0)::DOUBLE
FROM alert_log
UNION ALL
SELECT 'kpi_executive_summary', count(*), count(DISTINCT project_id),
       count(*) FILTER (is_critical_overrun), count(*) FILTER (is_warning_overrun),
       coalesce(sum(cumulative_actual_usd::DECIMAL(28, 6)), 0)::DOUBLE
FROM executive_summary
