-- uses: export_star_schema of dropped_reports
SELECT * FROM export_star_schema_of_dropped_reports
