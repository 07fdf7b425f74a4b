-- uses: alert_log
SELECT * FROM alert_log ORDER BY alert_type, project_id
