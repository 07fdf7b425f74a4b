-- uses: enrich_telemetry
SELECT report_id, project_id, date, days_elapsed, project_duration_days, pct_timeline_elapsed
FROM enrich_telemetry
