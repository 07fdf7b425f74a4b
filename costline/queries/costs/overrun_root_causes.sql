-- uses: accepted_reports, executive_summary
WITH reports AS (
    SELECT report_id, project_id, actual - coalesce(planned, 0) AS variance,
           hw_cost_actual_usd::DECIMAL(28, 6) - hw_cost_planned_usd::DECIMAL(28, 6) AS hardware,
           if(deployment_status IN ('Planning', 'Hardware Procurement', 'Staging & Config',
                                    'Site Installation', 'UAT', 'Go-Live', 'Monitoring', 'Closed'),
              deployment_status, 'Other') AS phase,
           CASE WHEN planned IS NULL THEN 'unplanned' WHEN is_spike_day THEN 'spikes'
                WHEN shipping_delay_days > 0 THEN 'delays' WHEN hardware IS NULL THEN 'unitemized'
           END AS circumstance
    FROM accepted_reports
    WHERE project_id IN (SELECT project_id FROM executive_summary WHERE is_critical_overrun)
), bookings AS (
    SELECT project_id, 'phase' AS breakdown, phase AS contributor, variance AS usd FROM reports
    UNION ALL
    SELECT project_id, 'cause', circumstance, variance FROM reports WHERE circumstance IS NOT NULL
    UNION ALL
    SELECT project_id, 'cause', 'hardware', hardware FROM reports WHERE circumstance IS NULL
    UNION ALL
    SELECT project_id, 'cause', 'labour', variance - hardware FROM reports WHERE circumstance IS NULL
), contributions AS (
    SELECT project_id, breakdown, contributor, count(*) AS reports, sum(usd) AS usd
    FROM bookings GROUP BY ALL
)
SELECT project_id, breakdown,
       row_number() OVER (PARTITION BY project_id, breakdown ORDER BY usd DESC, contributor)
           AS contribution_rank,
       contributor, reports, usd::DOUBLE AS contribution_usd,
       usd::DOUBLE / nullif(overrun_usd, 0) AS share_of_overrun, overrun_usd
FROM contributions
JOIN (SELECT project_id, sum(variance)::DOUBLE AS overrun_usd FROM reports GROUP BY ALL) USING (project_id)
