-- uses: filter_breaches, executive_summary
SELECT alert_type, project_id, min(date)::VARCHAR AS alert_date,
       CASE WHEN latest.is_critical_overrun THEN if(alert_type = 'CRITICAL', 'active', 'escalated')
            WHEN latest.is_warning_overrun THEN if(alert_type = 'WARNING', 'active', 'eased')
            ELSE 'resolved' END AS standing,
       latest.overrun_pct AS current_overrun_pct,
       max(date) AS last_flagged_date, count(DISTINCT date) AS flagged_days
FROM filter_breaches JOIN executive_summary AS latest USING (project_id)
GROUP BY ALL
