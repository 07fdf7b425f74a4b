-- The fact rows with the tenth of their project's timeline that they fall in.
-- uses: burn_metrics
SELECT *, (10 * days_elapsed + project_duration_days - 1) // project_duration_days AS tenth
FROM burn_metrics
