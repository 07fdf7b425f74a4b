-- uses: accepted_reports, alert_log, executive_summary
WITH members AS (
    SELECT DISTINCT selection_id, project_id FROM project_selections
), spend AS (
    SELECT selection_id, coalesce(sum(actual), 0)::DOUBLE AS total_actual_spend,
           coalesce(sum(planned), 0)::DOUBLE AS total_planned_spend,
           (coalesce(sum(actual), 0) - coalesce(sum(planned), 0))::DOUBLE AS budget_variance,
           total_actual_spend / nullif(total_planned_spend, 0) - 1 AS overall_burn_rate,
           total_planned_spend / nullif(count(planned), 0) AS planned_daily_baseline
    FROM members LEFT JOIN accepted_reports USING (project_id) GROUP BY selection_id
), alerted AS (
    SELECT selection_id, count(*) FILTER (alert_type = 'CRITICAL') AS critical_alert_count,
           count(*) FILTER (alert_type = 'WARNING') AS warning_alert_count
    FROM members LEFT JOIN alert_log USING (project_id) GROUP BY selection_id
), health AS (
    SELECT selection_id, count(status_flag) AS project_count,
           sum(health_score::DECIMAL(28, 6))::DOUBLE / count(health_score) AS avg_health_score
    FROM members LEFT JOIN executive_summary USING (project_id) GROUP BY selection_id
)
SELECT selection_id, project_count, spend.* EXCLUDE (selection_id),
       critical_alert_count, warning_alert_count, avg_health_score
FROM spend JOIN alerted USING (selection_id) JOIN health USING (selection_id)
