-- uses: alert_counts, spend_measures_cube, avg_health_score
WITH figures AS (
    SELECT critical_alert_count, warning_alert_count,
           coalesce((SELECT budget_variance FROM spend_measures_cube WHERE level = 7), 0)
               AS budget_variance,
           (SELECT health.avg_health_score FROM avg_health_score AS health WHERE level = 'total')
               AS avg_health_score
    FROM alert_counts WHERE level = 'total'
)
SELECT *, if(critical_alert_count > 0, 'red', 'green') AS critical_state,
       if(warning_alert_count > 0, 'yellow', 'green') AS warning_state,
       if(budget_variance > 0, 'red', 'green') AS variance_state,
       coalesce(avg_health_score > 85, false) AS health_is_green
FROM figures
