-- uses: export_star_schema
WITH dated AS (
    SELECT region, warning_alert_date::DATE AS warned, critical_alert_date::DATE AS critical
    FROM export_star_schema
)
SELECT region, count(*) AS project_count,
       count(*) FILTER (warned IS NULL AND critical IS NULL) AS never_alerted,
       count(warned) FILTER (critical IS NULL) AS warning_only,
       count(*) FILTER (warned < critical) AS warned_first,
       count(critical) FILTER (warned IS NULL OR warned >= critical) AS critical_unwarned,
       median(critical - warned) FILTER (warned < critical) AS median_notice_days
FROM dated GROUP BY region
