-- What publishing the raw reports does to them, by step and item.
-- uses: cleaning_audit, null_profile, quarantined_reports, dataset_summary, portfolio_report
SELECT step, column_name AS item, row_count::DOUBLE AS amount FROM cleaning_audit
UNION ALL
SELECT 'nulls', unnest(['raw', 'remaining']), unnest([raw_nulls, remaining_nulls])
FROM null_profile WHERE column_name = 'total'
UNION ALL
SELECT 'quarantined', reason, count(report_id)
FROM (VALUES ('missing_actual'), ('negative_actual')) AS reasons(reason)
LEFT JOIN quarantined_reports USING (reason) GROUP BY reason
UNION ALL
SELECT unnest(['written', 'spend_usd', 'spend_usd']), unnest(['master_dataset', 'planned', 'actual']),
       unnest([row_count, total_planned_usd, total_actual_usd])
FROM dataset_summary
UNION ALL
SELECT 'written', table_name, row_count FROM portfolio_report
