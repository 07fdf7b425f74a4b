-- uses: normalized_reports
SELECT * FROM normalized_reports WHERE date IS NOT NULL
