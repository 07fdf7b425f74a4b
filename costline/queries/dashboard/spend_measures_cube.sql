-- uses: accepted_reports
SELECT grouping(region, client, month)::BIGINT AS level, region, client, month,
       count(*) AS row_count,
       sum(actual)::DOUBLE AS total_actual_spend,
       coalesce(sum(planned), 0)::DOUBLE AS total_planned_spend,
       (sum(actual) - coalesce(sum(planned), 0))::DOUBLE AS budget_variance,
       total_actual_spend / nullif(total_planned_spend, 0) - 1 AS overall_burn_rate,
       total_planned_spend / nullif(count(planned), 0) AS planned_daily_baseline
FROM accepted_reports GROUP BY CUBE (region, client, month) HAVING count(*) > 0
