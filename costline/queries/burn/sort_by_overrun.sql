-- uses: executive_summary
SELECT * FROM executive_summary ORDER BY overrun_pct DESC NULLS LAST, project_id
