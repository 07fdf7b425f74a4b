-- uses: burn_metrics
SELECT report_id, project_id, date, pct_timeline_elapsed, projected_final_spend_usd
FROM burn_metrics
