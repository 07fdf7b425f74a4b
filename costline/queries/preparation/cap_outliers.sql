-- uses: impute_group_median, flag_outliers
SELECT filled.report_id, filled.project_id, filled.date,
       coalesce(spend.replacement_usd, actual_daily_spend_usd) AS actual_daily_spend_usd,
       coalesce(hardware.replacement_usd, hw_cost_actual_usd) AS hw_cost_actual_usd
FROM impute_group_median AS filled
LEFT JOIN flag_outliers AS spend
       ON spend.report_id = filled.report_id AND spend.column_name = 'actual_daily_spend_usd'
LEFT JOIN flag_outliers AS hardware
       ON hardware.report_id = filled.report_id AND hardware.column_name = 'hw_cost_actual_usd'
