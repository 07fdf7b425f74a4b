-- uses: latest_snapshot
SELECT project_id, client, region, fleet_size, deployment_status, pct_timeline_elapsed,
       cumulative_planned_usd, cumulative_actual_usd, overrun_pct, projected_final_spend_usd,
       projected_overrun_usd, total_planned_usd, health_score, is_critical_overrun,
       is_warning_overrun
FROM latest_snapshot
