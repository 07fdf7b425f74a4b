-- uses: burn_metrics
SELECT project_id, arg_max(COLUMNS(* EXCLUDE (project_id, position)), position)
FROM (SELECT *, row_number() OVER (ORDER BY date, report_id) AS position FROM burn_metrics)
GROUP BY project_id
