SELECT min(report_id) AS report_id, * EXCLUDE (report_id, received_at), count(*) AS copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM raw_telemetry GROUP BY ALL
