-- uses: latest_snapshot, tidy_catalogue
WITH measured AS (
    SELECT project_id, date AS as_of_date, cumulative_actual_usd AS spent_usd,
           end_date - start_date AS planned_days,
           round_even(planned_daily_budget * planned_days * 100, 0) / 100 AS total_budget_usd,
           round_even(least(1, greatest(0, (date - start_date + 1) / planned_days)) * 1e4, 0) / 1e4
               AS pct_timeline_elapsed
    FROM latest_snapshot JOIN tidy_catalogue USING (project_id) WHERE start_date < end_date
)
SELECT *,
       round_even(spent_usd / nullif(pct_timeline_elapsed, 0) * 100, 0) / 100 AS projected_final_spend_usd,
       round_even((projected_final_spend_usd - total_budget_usd) * 100, 0) / 100 + 0.0
           AS projected_overrun_usd
FROM measured
