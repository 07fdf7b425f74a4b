-- uses: accepted_reports
WITH days AS (
    SELECT grouping(region) = 1 AS is_total, region, date,
           count(DISTINCT project_id) AS reporting_projects,
           coalesce(sum(planned), 0) AS planned, sum(actual) AS actual
    FROM accepted_reports GROUP BY date, ROLLUP (region)
)
SELECT is_total, region, date, reporting_projects,
       planned::DOUBLE AS planned_usd, actual::DOUBLE AS actual_usd,
       (sum(planned) OVER so_far)::DOUBLE AS cumulative_planned_usd,
       (sum(actual) OVER so_far)::DOUBLE AS cumulative_actual_usd,
       cumulative_actual_usd / nullif(cumulative_planned_usd, 0) - 1 AS overrun
FROM days WINDOW so_far AS (PARTITION BY is_total, region ORDER BY date)
