-- The catalogue with standardized text and only finite budgets.
SELECT * REPLACE (
    nullif(regexp_replace(client, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS client,
    upper(nullif(regexp_replace(region, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')) AS region,
    if(isfinite(planned_daily_budget), planned_daily_budget, NULL) AS planned_daily_budget)
FROM projects
