-- uses: daily_ratios
SELECT project_id, count(*) AS fitted_days, avg(ratio) AS mean_ratio,
       if(count(*) > 1, regr_slope(ratio, days_elapsed), NULL) AS slope_per_day,
       avg(ratio) - slope_per_day * avg(days_elapsed) AS intercept,
       intercept + slope_per_day * max(project_duration_days) AS end_ratio
FROM daily_ratios GROUP BY project_id
