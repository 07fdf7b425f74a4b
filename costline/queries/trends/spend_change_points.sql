-- uses: daily_ratios
WITH splits AS (
    SELECT project_id, date AS change_date,
           count(*) OVER earlier AS days_before, count(*) OVER later AS days_after,
           avg(ratio) OVER earlier AS ratio_before, avg(ratio) OVER later AS ratio_after,
           var_pop(ratio) OVER earlier * days_before + var_pop(ratio) OVER later * days_after AS error
    FROM daily_ratios
    WINDOW earlier AS (PARTITION BY project_id ORDER BY date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY project_id ORDER BY date
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), best AS (
    SELECT * FROM splits WHERE days_before >= 7 AND days_after >= 7
    QUALIFY error <= min(error) OVER (PARTITION BY project_id) + 1e-9
)
SELECT * EXCLUDE (error) FROM best QUALIFY change_date = min(change_date) OVER (PARTITION BY project_id)
