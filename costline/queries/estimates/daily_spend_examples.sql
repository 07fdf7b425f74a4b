-- The days whose spend is forecast.
-- uses: usable_reports
WITH days AS (
    SELECT project_id, date, sum(planned_daily_spend_usd) AS planned_usd,
           sum(actual_daily_spend_usd) AS actual_usd, max(date) OVER () - 28 AS cutoff
    FROM usable_reports WHERE planned_daily_spend_usd > 0 AND actual_daily_spend_usd >= 0
    GROUP BY project_id, date
)
SELECT * EXCLUDE (cutoff) FROM days
QUALIFY date > cutoff AND count(*) FILTER (date <= cutoff) OVER (PARTITION BY project_id) >= 14
