-- uses: daily_spend, tidy_catalogue
WITH budgeted AS (
    SELECT spend.project_id, date, revision_id, actual,
           coalesce(revision.planned_daily_budget, listed.planned_daily_budget) AS budget_usd
    FROM daily_spend AS spend
    LEFT JOIN tidy_catalogue AS listed USING (project_id)
    LEFT JOIN (FROM budget_revisions WHERE isfinite(planned_daily_budget)) AS revision
           ON revision.project_id = spend.project_id AND effective_date <= date
    QUALIFY row_number() OVER (PARTITION BY spend.project_id, date
                               ORDER BY effective_date DESC, approved_at DESC, revision_id DESC) = 1
)
SELECT project_id, date, revision_id, budget_usd, actual::DOUBLE AS actual_usd,
       coalesce(sum(budget_usd::DECIMAL(28, 6)) OVER so_far, 0)::DOUBLE AS cumulative_budget_usd,
       (sum(actual) OVER so_far)::DOUBLE AS cumulative_actual_usd,
       cumulative_actual_usd / nullif(cumulative_budget_usd, 0) - 1 AS overrun
FROM budgeted WINDOW so_far AS (PARTITION BY project_id ORDER BY date)
