-- uses: drop_invalid_dates
SELECT report_id, date, strftime(date, '%Y-%m-%d') AS date_text FROM drop_invalid_dates
