-- uses: alert_log
SELECT CASE grouping(region, month) WHEN 0 THEN 'month' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region, month,
       count(*) FILTER (alert_type = 'CRITICAL') AS critical_alert_count,
       count(*) FILTER (alert_type = 'WARNING') AS warning_alert_count
FROM (SELECT *, alert_date[:7] AS month FROM alert_log) GROUP BY ROLLUP (region, month)
