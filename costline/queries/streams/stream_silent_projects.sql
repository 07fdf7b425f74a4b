WITH pauses AS (
    SELECT project_id, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY project_id ORDER BY received_at) AS resumed_at,
           max(received_at) OVER () AS latest
    FROM raw_telemetry
)
SELECT project_id, silent_from, resumed_at,
       (epoch_us(coalesce(resumed_at, latest)) - epoch_us(silent_from)) / 3600e6 AS silent_hours
FROM pauses WHERE project_id <> '' AND silent_hours > 72
