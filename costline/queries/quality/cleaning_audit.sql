-- uses: normalized_reports, usable_reports, impute_group_median, flag_outliers
WITH known_before AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM usable_reports)
    ON COLUMNS(*) INTO NAME column_name VALUE cells
), known_after AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (report_id, project_id, date))) FROM impute_group_median)
    ON COLUMNS(*) INTO NAME column_name VALUE cells
)
SELECT 'rows_in' AS step, 'all' AS column_name, count(*) AS row_count FROM normalized_reports
UNION ALL
SELECT 'dropped', 'date', count(*) FROM normalized_reports WHERE date IS NULL
UNION ALL
SELECT 'dropped', 'project_id', count(date) FROM normalized_reports WHERE project_id IS NULL
UNION ALL
SELECT 'filled', column_name, known_after.cells - known_before.cells
FROM known_before JOIN known_after USING (column_name)
UNION ALL
SELECT 'capped', column_name, count(report_id)
FROM (VALUES ('actual_daily_spend_usd'), ('hw_cost_actual_usd')) AS capped(column_name)
LEFT JOIN flag_outliers USING (column_name) GROUP BY column_name
UNION ALL
SELECT 'rows_out', 'all', count(*) FROM usable_reports
