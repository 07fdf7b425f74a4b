-- uses: impute_group_median
WITH cells AS (
    UNPIVOT impute_group_median ON actual_daily_spend_usd, hw_cost_actual_usd
    INTO NAME column_name VALUE value_usd
), spread AS (
    SELECT project_id, column_name,
           favg(value_usd) AS project_mean, stddev_samp(value_usd) AS project_stddev
    FROM cells GROUP BY ALL HAVING min(value_usd) < max(value_usd)
)
SELECT report_id, column_name, project_id, date, value_usd, project_mean, project_stddev,
       if(value_usd > project_mean, 'high', 'low') AS side,
       round_even((project_mean + 2.5 * project_stddev) * 1e6, 0) / 1e6 AS replacement_usd
FROM cells JOIN spread USING (project_id, column_name)
WHERE abs(value_usd - project_mean) > 3 * project_stddev
