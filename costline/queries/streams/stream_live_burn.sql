-- uses: usable_reports
WITH cents AS (
    SELECT project_id, count(*) AS reports, max(date) AS last_date,
           coalesce(sum(round_even(actual_daily_spend_usd * 100, 0)::BIGINT)
                    FILTER (planned_daily_spend_usd IS NOT NULL), 0) AS actual,
           coalesce(sum(round_even(planned_daily_spend_usd * 100, 0)::BIGINT)
                    FILTER (actual_daily_spend_usd IS NOT NULL), 0) AS planned
    FROM usable_reports GROUP BY project_id
)
SELECT project_id, reports, last_date, actual / 100 AS actual_usd, planned / 100 AS planned_usd,
       if(planned > 0, actual_usd / planned_usd - 1, NULL) AS overrun,
       CASE WHEN planned > 0 AND actual * 100 > planned * 110 THEN 'CRITICAL'
            WHEN planned > 0 AND actual * 100 > planned * 105 THEN 'WARNING'
            ELSE 'ON TRACK' END AS status
FROM cents
