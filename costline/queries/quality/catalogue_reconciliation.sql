-- uses: tidy_catalogue, executive_summary
WITH compared AS (
    SELECT project_id, unnest(['client', 'region', 'fleet_size']) AS finding,
           unnest([listed.client, listed.region, listed.fleet_size::VARCHAR]) AS catalogue_value,
           unnest([seen.client, seen.region, seen.fleet_size::VARCHAR]) AS reported_value
    FROM tidy_catalogue AS listed JOIN executive_summary AS seen USING (project_id)
)
SELECT * FROM compared WHERE catalogue_value <> reported_value
UNION ALL
SELECT project_id, 'not_in_catalogue', NULL, NULL
FROM executive_summary ANTI JOIN tidy_catalogue USING (project_id)
UNION ALL
SELECT project_id, 'no_reports', NULL, NULL
FROM tidy_catalogue ANTI JOIN executive_summary USING (project_id)
