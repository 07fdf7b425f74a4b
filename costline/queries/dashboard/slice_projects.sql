-- uses: burn_metrics
SELECT * FROM burn_metrics WHERE project_id IN (SELECT project_id FROM project_selections)
