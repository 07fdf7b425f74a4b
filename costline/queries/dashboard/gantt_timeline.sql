-- uses: master_dataset, executive_summary
SELECT project_id, reports.deployment_status, latest.client, project_start_date, project_end_date,
       min(date) AS phase_start_date, max(date) AS phase_end_date, overrun_pct_display, health_score
FROM master_dataset AS reports JOIN executive_summary AS latest USING (project_id)
GROUP BY ALL
