-- uses: normalized_reports, clean_telemetry
WITH checked AS (
    SELECT 'raw' AS stage, report_id, date, project_id, actual_daily_spend_usd AS spend
    FROM normalized_reports
    UNION ALL
    SELECT 'cleaned', report_id, date, project_id, actual_daily_spend_usd FROM clean_telemetry
    UNION ALL
    SELECT 'cleaned', report_id, date, project_id, actual_daily_spend_usd FROM normalized_reports
    WHERE date IS NOT NULL AND project_id IS NULL
), counted AS (
    SELECT stage, count(report_id) AS rows_checked,
           count(report_id) - count(date) AS date_present,
           count(report_id) - count(project_id) AS project_present,
           count(report_id) - count(spend) AS actual_present,
           count(report_id) - count(*) FILTER (spend >= 0) AS actual_not_negative
    FROM (VALUES ('raw'), ('cleaned')) AS stages(stage) LEFT JOIN checked USING (stage)
    GROUP BY stage
)
SELECT stage, rule, rows_checked, violations,
       max(violations) OVER (PARTITION BY stage) = 0 AS stage_passes
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (stage, rows_checked)) INTO NAME rule VALUE violations)
