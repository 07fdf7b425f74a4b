-- uses: daily_spend
SELECT project_id, date,
       (sum(actual) OVER last_7)::DOUBLE AS actual_7d_usd,
       (sum(planned) OVER last_7)::DOUBLE AS planned_7d_usd,
       actual_7d_usd / nullif(planned_7d_usd, 0) AS burn_rate_7d,
       (sum(actual) OVER last_30)::DOUBLE AS actual_30d_usd,
       (sum(planned) OVER last_30)::DOUBLE AS planned_30d_usd,
       actual_30d_usd / nullif(planned_30d_usd, 0) AS burn_rate_30d,
       count(*) OVER last_30 AS reported_days_30d
FROM daily_spend
WINDOW last_7 AS (PARTITION BY project_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY project_id ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
