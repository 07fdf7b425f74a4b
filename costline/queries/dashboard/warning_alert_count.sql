-- uses: alert_counts
SELECT region, warning_alert_count FROM alert_counts WHERE level = 'region'
