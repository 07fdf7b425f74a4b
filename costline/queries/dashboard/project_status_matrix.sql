-- uses: executive_summary
SELECT project_id, client, overrun_pct_display, health_score, status_flag, pct_timeline_display,
       CASE WHEN overrun_pct_display > 10 THEN 'red' WHEN overrun_pct_display >= 5 THEN 'orange'
            WHEN overrun_pct_display < 5 THEN 'green' END AS overrun_band,
       replace(printf('%.1f%%', overrun_pct_display), '.0%', '%') AS overrun_label,
       CASE WHEN health_score >= 90 THEN 'Excellent' WHEN health_score >= 75 THEN 'Good'
            WHEN health_score >= 60 THEN 'At Risk' WHEN health_score < 60 THEN 'Critical'
       END AS health_category
FROM executive_summary
