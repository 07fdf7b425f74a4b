-- uses: burn_metrics, alert_log, executive_summary
SELECT *,
       (SELECT count(*) FROM burn_metrics WHERE project_id = summary.project_id) AS fact_rows,
       (SELECT alert_date FROM alert_log
        WHERE project_id = summary.project_id AND alert_type = 'CRITICAL') AS critical_alert_date,
       (SELECT alert_date FROM alert_log
        WHERE project_id = summary.project_id AND alert_type = 'WARNING') AS warning_alert_date
FROM executive_summary AS summary
