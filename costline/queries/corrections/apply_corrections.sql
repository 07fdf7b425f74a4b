-- uses: winning_changes
SELECT * EXCLUDE (received_at), NULL::BIGINT AS last_change_id
FROM raw_telemetry ANTI JOIN winning_changes USING (report_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at, reason), change_id
FROM winning_changes WHERE change_type = 'upsert'
