-- The days whose risk is scored, with what followed them.
-- uses: closing_states
SELECT project_id, date, overrun_pct, day(project_start_date) % 5 = 0 AS is_test,
       CASE WHEN bool_or(is_critical_overrun) OVER next_two_weeks THEN true
            WHEN project_end_date - date >= 14 THEN false END AS turns_critical
FROM closing_states
WINDOW next_two_weeks AS (PARTITION BY project_id ORDER BY days_elapsed
                          RANGE BETWEEN 1 FOLLOWING AND 14 FOLLOWING)
QUALIFY NOT is_critical_overrun AND overrun_pct IS NOT NULL
