-- uses: filter_breaches
SELECT project_id, alert_type,
       arg_min(COLUMNS(['date', 'client', 'region', 'deployment_status', 'cumulative_planned_usd',
                        'cumulative_actual_usd', 'overrun_pct', 'projected_overrun_usd',
                        'health_score']), position)
FROM (SELECT *, row_number() OVER (ORDER BY date, report_id) AS position FROM filter_breaches)
GROUP BY project_id, alert_type
