-- uses: alert_counts
SELECT region, critical_alert_count FROM alert_counts WHERE level = 'region'
