-- uses: project_status_matrix
SELECT project_id, overrun_pct_display, overrun_label FROM project_status_matrix
