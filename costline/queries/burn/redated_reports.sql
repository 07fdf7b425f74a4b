-- The records of the dropped files, with dates in two further patterns rewritten.
-- uses: dropped_reports
WITH readings AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN concat_ws('-', date[7:], date[4:5], date[:2])
                WHEN regexp_full_match(date, '[0-9]{8}')
                THEN concat_ws('-', date[:4], date[5:6], date[7:])
           END AS reading,
           reading >= '0001' AND try_cast(reading AS DATE) IS NOT NULL AS is_real
    FROM dropped_reports
)
SELECT * EXCLUDE (reading, is_real) REPLACE (if(is_real, reading, date) AS date),
       if(is_real, if(length(readings.date) = 8, 'yyyyMMdd', 'dd/MM/yyyy'), NULL) AS date_pattern
FROM readings
