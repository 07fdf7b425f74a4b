-- uses: drop_invalid_dates
SELECT * FROM drop_invalid_dates ORDER BY project_id NULLS LAST, date, report_id
