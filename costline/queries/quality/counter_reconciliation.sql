-- uses: usable_reports
WITH single_days AS (
    SELECT *, round_even(cumulative_actual_usd * 100, 0) AS counter_cents FROM usable_reports
    QUALIFY count(*) OVER (PARTITION BY project_id, date) = 1
), steps AS (
    SELECT later.*, later.counter_cents - earlier.counter_cents AS step_cents
    FROM single_days AS earlier
    JOIN single_days AS later ON later.project_id = earlier.project_id AND later.date = earlier.date + 1
)
SELECT report_id, project_id, date,
       CASE WHEN step_cents < 0 THEN 'reset'
            WHEN actual_daily_spend_usd IS NULL THEN 'recoverable'
            WHEN abs(round_even(actual_daily_spend_usd * 100, 0) - step_cents) > 1 THEN 'mismatch'
       END AS finding,
       actual_daily_spend_usd AS reported_actual_usd, step_cents / 100 AS counter_step_usd
FROM steps WHERE step_cents IS NOT NULL AND finding IS NOT NULL
