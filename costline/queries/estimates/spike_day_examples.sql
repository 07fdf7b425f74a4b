-- The rows that the spike classifier scores.
-- uses: usable_reports
SELECT report_id, project_id, date, is_spike_day, day(date) % 5 = 0 AS is_test FROM usable_reports
