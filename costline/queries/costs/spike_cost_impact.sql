-- uses: accepted_reports
WITH normal AS (
    SELECT project_id, median(actual_daily_spend_usd) AS cost
    FROM accepted_reports WHERE NOT is_spike_day GROUP BY project_id
)
SELECT region, date_trunc('week', date)::DATE AS week_start, count(*) AS reports,
       count(*) FILTER (is_spike_day) AS spike_reports,
       count(DISTINCT project_id) FILTER (is_spike_day) AS projects_hit,
       coalesce(fsum(actual_daily_spend_usd - cost) FILTER (is_spike_day), 0) AS excess_cost_usd
FROM accepted_reports LEFT JOIN normal USING (project_id) GROUP BY ALL
