-- uses: usable_headers
WITH records AS (
    SELECT file_name, line_no, names,
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
    FROM telemetry_csv_lines JOIN usable_headers USING (file_name)
    WHERE line_no <> 1 AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*|)){15}')
), unquoted AS (
    SELECT file_name, line_no, name,
           if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS text
    FROM (SELECT file_name, line_no, unnest(names) AS name, unnest(fields) AS field FROM records)
), cells AS (
    SELECT file_name, line_no, name,
           if(text IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None'),
              NULL, text) AS value,
           CASE WHEN value IS NULL
                  OR name IN ('date', 'project_id', 'client', 'region', 'deployment_status') THEN true
                WHEN name = 'is_spike_day' THEN lower(value) IN ('true', 'false')
                WHEN NOT regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN false
                ELSE name <> 'fleet_size' OR try_cast(value AS DOUBLE) % 1 = 0
           END AS readable
    FROM unquoted
), accepted AS (
    SELECT file_name, line_no, map_from_entries(list((name, value))) AS cell
    FROM cells GROUP BY ALL HAVING bool_and(readable)
)
SELECT file_name, line_no, cell['date'] AS date, cell['project_id'] AS project_id,
       cell['client'] AS client, cell['region'] AS region,
       cell['fleet_size']::DOUBLE::BIGINT AS fleet_size,
       cell['deployment_status'] AS deployment_status,
       cell['planned_daily_spend_usd']::DOUBLE AS planned_daily_spend_usd,
       cell['actual_daily_spend_usd']::DOUBLE AS actual_daily_spend_usd,
       cell['hw_cost_actual_usd']::DOUBLE AS hw_cost_actual_usd,
       cell['hw_cost_planned_usd']::DOUBLE AS hw_cost_planned_usd,
       cell['labor_hours']::DOUBLE AS labor_hours,
       cell['shipping_delay_days']::DOUBLE AS shipping_delay_days,
       cell['cumulative_planned_usd']::DOUBLE AS cumulative_planned_usd,
       cell['cumulative_actual_usd']::DOUBLE AS cumulative_actual_usd,
       lower(cell['is_spike_day']) = 'true' AS is_spike_day
FROM accepted
