-- uses: accepted_reports, project_metadata
SELECT * EXCLUDE (planned, actual, cumulative_planned_usd, cumulative_actual_usd),
       date - project_start_date + 1 AS days_elapsed,
       project_end_date - project_start_date + 1 AS project_duration_days,
       round_even(days_elapsed / project_duration_days * 1e4, 0) / 1e4 AS pct_timeline_elapsed
FROM accepted_reports JOIN project_metadata USING (project_id)
