-- uses: forecast_at_completion, daily_spend
WITH paced AS (
    SELECT project_id, as_of_date, end_date,
           round_even((total_budget_usd - spent_usd) * 100, 0) / 100 AS remaining_usd,
           sum(actual)::DOUBLE / count(*) AS daily_pace_usd
    FROM forecast_at_completion JOIN projects USING (project_id) JOIN daily_spend USING (project_id)
    WHERE date > as_of_date - 30 AND total_budget_usd > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (end_date),
       if(remaining_usd <= 0, 0, remaining_usd / nullif(daily_pace_usd, 0)) AS runway_days,
       greatest(end_date - as_of_date - 1, 0) AS planned_days_left,
       planned_days_left * daily_pace_usd > remaining_usd + 0.005 AS runs_out
FROM paced
