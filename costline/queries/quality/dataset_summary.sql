-- uses: accepted_reports
SELECT count(*) AS row_count, count(DISTINCT project_id) AS project_count,
       min(date) AS first_date, max(date) AS last_date,
       coalesce(sum(planned), 0)::DOUBLE AS total_planned_usd,
       coalesce(sum(actual), 0)::DOUBLE AS total_actual_usd,
       coalesce(string_agg(DISTINCT region, '|' ORDER BY region), '') AS regions
FROM accepted_reports
