-- The records of the dropped files, numbered in order of file and line.
-- uses: read_raw_csv
SELECT row_number() OVER (ORDER BY file_name, line_no) AS report_id,
       * EXCLUDE (file_name, line_no), NULL::TIMESTAMP AS received_at
FROM read_raw_csv
