-- uses: project_status_matrix
SELECT project_id, overrun_pct_display, overrun_band FROM project_status_matrix
