-- uses: normalized_reports, clean_telemetry
WITH unparsed AS (
    SELECT normal.* REPLACE (nullif(sent.date, '') AS date)
    FROM normalized_reports AS normal JOIN raw_telemetry AS sent USING (report_id)
), before_cleaning AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (report_id))) FROM unparsed)
    ON COLUMNS(*) INTO NAME column_name VALUE raw_nulls
), after_cleaning AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM clean_telemetry)
    ON COLUMNS(*) INTO NAME column_name VALUE remaining_nulls
)
SELECT coalesce(column_name, 'total') AS column_name, sum(raw_nulls)::BIGINT AS raw_nulls,
       sum(remaining_nulls)::BIGINT AS remaining_nulls
FROM before_cleaning JOIN after_cleaning USING (column_name)
GROUP BY ROLLUP (column_name)
