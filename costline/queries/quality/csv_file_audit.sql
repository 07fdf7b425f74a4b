-- uses: usable_headers, read_raw_csv
WITH checked AS (
    SELECT lines.*, line_no <> 1 AND coalesce(line_text, '') <> '' AS is_data,
           loaded.file_name IS NOT NULL AS is_accepted
    FROM telemetry_csv_lines AS lines LEFT JOIN read_raw_csv AS loaded USING (file_name, line_no)
)
SELECT file_name, file_name IN (SELECT file_name FROM usable_headers) AS header_ok,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_accepted) AS accepted_lines,
       count(*) FILTER (is_data AND NOT is_accepted) AS rejected_lines,
       min(line_no) FILTER (is_data AND NOT is_accepted) AS first_rejected_line,
       accepted_lines - count(DISTINCT line_text) FILTER (is_accepted) AS repeated_lines
FROM checked GROUP BY file_name
