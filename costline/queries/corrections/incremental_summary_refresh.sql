-- uses: winning_changes, executive_summary of corrected_reports
WITH touched AS (
    SELECT project_id FROM raw_telemetry SEMI JOIN winning_changes USING (report_id)
    UNION
    SELECT project_id FROM winning_changes WHERE change_type = 'upsert'
)
SELECT summary.*, touched.project_id IS NOT NULL AS recomputed
FROM executive_summary_of_corrected_reports AS summary LEFT JOIN touched USING (project_id)
