-- uses: first_breach
SELECT alert_type, project_id, client, region, date::VARCHAR AS alert_date, deployment_status,
       round_even(overrun_pct * 100 * 100, 0) / 100 AS overrun_pct,
       round_even((cumulative_actual_usd - cumulative_planned_usd) * 100, 0) / 100 AS overrun_usd,
       projected_overrun_usd, health_score
FROM first_breach
