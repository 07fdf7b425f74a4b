-- uses: closing_states
WITH carried AS (
    SELECT project_id, date,
           last_value(COLUMNS(['client', 'region', 'fleet_size', 'deployment_status']) IGNORE NULLS)
               OVER (PARTITION BY project_id ORDER BY date)
    FROM closing_states
), changes AS (
    SELECT * FROM carried
    QUALIFY [client, region, fleet_size::VARCHAR, deployment_status] IS DISTINCT FROM
            lag([client, region, fleet_size::VARCHAR, deployment_status])
                OVER (PARTITION BY project_id ORDER BY date)
)
SELECT project_id, row_number() OVER versions AS version, client, region, fleet_size,
       deployment_status, date AS valid_from, lead(date) OVER versions AS valid_to,
       valid_to IS NULL AS is_current
FROM changes WINDOW versions AS (PARTITION BY project_id ORDER BY date)
