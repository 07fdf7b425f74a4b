-- uses: executive_summary
SELECT project_id, is_critical_overrun, is_warning_overrun, status_flag FROM executive_summary
