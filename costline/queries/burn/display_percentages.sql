-- uses: executive_summary
SELECT project_id, overrun_pct, pct_timeline_elapsed, overrun_pct_display, pct_timeline_display
FROM executive_summary
