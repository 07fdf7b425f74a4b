-- uses: csv_file_audit, published_figures of redated_reports
SELECT * FROM published_figures_of_redated_reports
UNION ALL
SELECT unnest(['files', 'files', 'lines', 'lines']),
       unnest(['accepted', 'rejected', 'accepted', 'rejected']),
       unnest([count(*) FILTER (header_ok), count(*) FILTER (NOT header_ok),
               coalesce(sum(accepted_lines), 0), coalesce(sum(rejected_lines), 0)])
FROM csv_file_audit
UNION ALL
SELECT 'dates', date_pattern, count(report_id)
FROM (VALUES ('dd/MM/yyyy'), ('yyyyMMdd')) AS patterns(date_pattern)
LEFT JOIN redated_reports USING (date_pattern) GROUP BY date_pattern
