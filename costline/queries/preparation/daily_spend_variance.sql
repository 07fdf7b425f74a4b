-- uses: usable_reports, cap_outliers
SELECT report_id, capped.project_id, capped.date, planned_daily_spend_usd,
       capped.actual_daily_spend_usd,
       round_even((capped.actual_daily_spend_usd - planned_daily_spend_usd) * 100, 0) / 100 + 0.0
           AS daily_spend_variance_usd
FROM usable_reports JOIN cap_outliers AS capped USING (report_id)
