WITH trimmed AS (
    SELECT report_id,
           nullif(regexp_replace(COLUMNS(['client', 'region', 'deployment_status']),
                                 '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
    FROM raw_telemetry
)
SELECT * REPLACE (upper(region) AS region) FROM trimmed
