-- The change that decides each corrected report.
SELECT * FROM telemetry_corrections WHERE change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY changed_at DESC, change_id DESC) = 1
