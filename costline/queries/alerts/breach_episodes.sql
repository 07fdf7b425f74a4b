-- uses: closing_states
WITH days AS (
    SELECT *, is_critical_overrun OR is_warning_overrun AS in_breach FROM closing_states
)
SELECT breached.project_id, min(breached.date) AS start_date, max(breached.date) AS end_date,
       count(*) AS breach_days, count(*) FILTER (breached.is_critical_overrun) AS critical_days,
       max(breached.overrun_pct) AS peak_overrun_pct,
       first(breached.date ORDER BY breached.overrun_pct DESC, breached.date) AS peak_date,
       recovered.date AS recovered_date
FROM (SELECT * FROM days WHERE in_breach) AS breached
ASOF LEFT JOIN (SELECT * FROM days WHERE NOT in_breach) AS recovered
    ON breached.project_id = recovered.project_id AND breached.date < recovered.date
GROUP BY breached.project_id, recovered.date
