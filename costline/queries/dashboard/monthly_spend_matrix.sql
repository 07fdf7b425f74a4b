-- uses: accepted_reports
SELECT project_id, year(date) AS year,
       sum(actual) FILTER (month(date) = 1)::DOUBLE AS m01,
       sum(actual) FILTER (month(date) = 2)::DOUBLE AS m02,
       sum(actual) FILTER (month(date) = 3)::DOUBLE AS m03,
       sum(actual) FILTER (month(date) = 4)::DOUBLE AS m04,
       sum(actual) FILTER (month(date) = 5)::DOUBLE AS m05,
       sum(actual) FILTER (month(date) = 6)::DOUBLE AS m06,
       sum(actual) FILTER (month(date) = 7)::DOUBLE AS m07,
       sum(actual) FILTER (month(date) = 8)::DOUBLE AS m08,
       sum(actual) FILTER (month(date) = 9)::DOUBLE AS m09,
       sum(actual) FILTER (month(date) = 10)::DOUBLE AS m10,
       sum(actual) FILTER (month(date) = 11)::DOUBLE AS m11,
       sum(actual) FILTER (month(date) = 12)::DOUBLE AS m12,
       sum(actual)::DOUBLE AS year_total_usd
FROM accepted_reports GROUP BY ALL
