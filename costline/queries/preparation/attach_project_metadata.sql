-- uses: accepted_reports, project_metadata
SELECT report_id, project_id, date, project_start_date, project_end_date, total_planned_usd
FROM accepted_reports LEFT JOIN project_metadata USING (project_id)
