-- uses: alert_log
SELECT * FROM alert_log
