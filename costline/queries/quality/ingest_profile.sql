-- uses: normalized_reports
SELECT grouping(project_id) = 1 AS is_total, project_id, count(*) AS row_count,
       count(DISTINCT project_id) AS project_count, count(*) FILTER (is_spike_day) AS spike_rows
FROM normalized_reports GROUP BY ROLLUP (project_id)
