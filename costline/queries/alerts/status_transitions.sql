-- uses: burn_metrics
WITH month_ends AS (
    SELECT project_id, month, year(date) * 12 + month(date) AS month_number,
           last(CASE WHEN is_critical_overrun THEN 'CRITICAL' WHEN is_warning_overrun THEN 'WARNING'
                     ELSE 'ON TRACK' END ORDER BY date, report_id) AS status
    FROM burn_metrics GROUP BY ALL
), counted AS (
    SELECT later.month, earlier.status AS from_status, later.status AS to_status,
           count(*) AS project_count
    FROM month_ends AS earlier
    JOIN month_ends AS later
      ON later.project_id = earlier.project_id AND later.month_number = earlier.month_number + 1
    GROUP BY ALL
)
SELECT *, project_count / sum(project_count) OVER (PARTITION BY month, from_status) AS share
FROM counted
