-- uses: alert_log, alert_log of corrected_reports
SELECT project_id, alert_type,
       CASE WHEN earlier.alert_date IS NULL THEN 'raised'
            WHEN later.alert_date IS NULL THEN 'withdrawn'
            WHEN earlier.alert_date <> later.alert_date THEN 'moved'
            WHEN abs(earlier.overrun_usd - later.overrun_usd) > 0.005 THEN 'restated'
       END AS change_kind,
       earlier.alert_date AS old_alert_date, later.alert_date AS new_alert_date,
       earlier.overrun_usd AS old_overrun_usd, later.overrun_usd AS new_overrun_usd
FROM alert_log AS earlier
FULL JOIN alert_log_of_corrected_reports AS later USING (project_id, alert_type)
WHERE change_kind IS NOT NULL
