-- uses: export_star_schema of quarterly_histories, project_metadata of quarterly_histories
SELECT project_id[8:] AS project_id, project_id[:7] AS quarter, fact_rows AS reports_known,
       project_end_date AS last_report_date, cumulative_planned_usd, cumulative_actual_usd,
       overrun_pct, health_score, status_flag
FROM export_star_schema_of_quarterly_histories
JOIN project_metadata_of_quarterly_histories USING (project_id)
