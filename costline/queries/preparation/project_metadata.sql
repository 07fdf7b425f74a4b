-- uses: accepted_reports
SELECT project_id, min(date) AS project_start_date, max(date) AS project_end_date,
       coalesce(sum(planned), 0)::DOUBLE AS total_planned_usd
FROM accepted_reports GROUP BY project_id
