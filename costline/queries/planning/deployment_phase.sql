-- uses: planned_budget_schedule
SELECT project_id, planned_phase, min(date) AS planned_start, count(*) AS planned_days
FROM planned_budget_schedule GROUP BY ALL
