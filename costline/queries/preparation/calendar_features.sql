-- uses: drop_invalid_dates
SELECT report_id, date, strftime(date, '%Y-%m') AS month, weekofyear(date) AS week,
       dayname(date) AS day_of_week, isodow(date) >= 6 AS is_weekend
FROM drop_invalid_dates
