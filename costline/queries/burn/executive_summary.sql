-- uses: kpi_columns
SELECT *,
       round_even(overrun_pct * 100 * 10, 0) / 10 + 0.0 AS overrun_pct_display,
       round_even(pct_timeline_elapsed * 100 * 10, 0) / 10 AS pct_timeline_display,
       CASE WHEN is_critical_overrun THEN '🔴 CRITICAL'
            WHEN is_warning_overrun THEN '🟡 WARNING'
            ELSE '🟢 ON TRACK' END AS status_flag
FROM kpi_columns
