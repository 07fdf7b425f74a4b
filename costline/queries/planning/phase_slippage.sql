-- uses: deployment_phase, accepted_reports
SELECT phase.project_id, planned_phase, planned_start, planned_days, min(date) AS reported_start,
       count(DISTINCT date) AS reported_days, coalesce(sum(actual), 0)::DOUBLE AS actual_usd,
       min(date) - planned_start AS slip_days
FROM deployment_phase AS phase
LEFT JOIN accepted_reports AS report
       ON report.project_id = phase.project_id AND deployment_status = planned_phase
WHERE phase.project_id IN (SELECT project_id FROM accepted_reports)
GROUP BY phase.project_id, planned_phase, planned_start, planned_days
