-- uses: usable_reports, tidy_catalogue
WITH marks AS (
    SELECT project_id, unnest([100, 105, 110])::BIGINT AS budget_pct,
           round_even(planned_daily_budget * 100, 0)::HUGEINT * (end_date - start_date) AS budget
    FROM tidy_catalogue WHERE start_date < end_date AND planned_daily_budget > 0
), running AS (
    SELECT project_id, report_id, received_at,
           sum(round_even(actual_daily_spend_usd * 100, 0)::BIGINT)
               OVER (PARTITION BY project_id ORDER BY received_at, report_id) AS spent
    FROM usable_reports
)
SELECT project_id, budget_pct, budget / 100 AS total_budget_usd, report_id, received_at,
       spent / 100 AS spent_usd
FROM marks JOIN running USING (project_id)
WHERE spent * 100 > budget * budget_pct
QUALIFY row_number() OVER (PARTITION BY project_id, budget_pct ORDER BY received_at, report_id) = 1
