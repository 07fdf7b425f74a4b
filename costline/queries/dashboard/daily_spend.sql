-- The exact planned and actual spend of each project and reported day.
-- uses: accepted_reports
SELECT project_id, date, count(*) AS reports, coalesce(sum(planned), 0) AS planned,
       sum(actual) AS actual
FROM accepted_reports GROUP BY project_id, date
