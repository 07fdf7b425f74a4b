-- uses: burn_metrics
WITH rules AS (
    SELECT policy_id, 'CRITICAL' AS alert_type, critical_above AS above, 'inf'::DOUBLE AS up_to
    FROM alert_policies
    UNION ALL
    SELECT policy_id, 'WARNING', warning_above, critical_above FROM alert_policies
), history AS (
    SELECT project_id, overrun_pct, days_elapsed,
           row_number() OVER (PARTITION BY project_id ORDER BY date DESC, report_id DESC) AS from_end
    FROM burn_metrics
), fired AS (
    SELECT policy_id, alert_type, project_id, count(*) AS flagged,
           min(days_elapsed) AS first_day, min(from_end) AS from_end
    FROM rules JOIN history ON overrun_pct > above AND overrun_pct <= up_to
    GROUP BY ALL
)
SELECT policy_id, alert_type, coalesce(sum(flagged), 0)::BIGINT AS flagged_rows,
       count(project_id) AS alert_count, count(*) FILTER (from_end = 1) AS still_flagged,
       median(first_day) AS median_days_to_alert
FROM rules LEFT JOIN fired USING (policy_id, alert_type)
GROUP BY ALL
