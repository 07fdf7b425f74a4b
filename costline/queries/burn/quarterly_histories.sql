-- Each project's reports as known at each quarter end, laid out as a project of their own.
WITH arrivals AS (
    SELECT *, strftime(received_at, '%Y') || '-Q' || quarter(received_at) AS arrived
    FROM raw_telemetry WHERE project_id <> ''
)
SELECT arrivals.* EXCLUDE (arrived) REPLACE (
           row_number() OVER (ORDER BY report_id, quarter) AS report_id,
           quarter || project_id AS project_id)
FROM arrivals JOIN (SELECT DISTINCT project_id, arrived AS quarter FROM arrivals) USING (project_id)
WHERE arrived <= quarter
