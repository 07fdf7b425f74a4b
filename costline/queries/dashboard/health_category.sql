-- uses: project_status_matrix
SELECT project_id, health_score, health_category FROM project_status_matrix
