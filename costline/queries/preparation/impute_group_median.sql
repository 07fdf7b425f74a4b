-- The middle two values are averaged by hand, since interpolating can differ in the last bit.
-- uses: usable_reports
WITH medians AS (
    SELECT project_id,
           (quantile_disc(actual_daily_spend_usd, 0.5)
               - quantile_disc(-actual_daily_spend_usd, 0.5)) / 2 AS spend,
           (quantile_disc(hw_cost_actual_usd, 0.5)
               - quantile_disc(-hw_cost_actual_usd, 0.5)) / 2 AS hardware,
           (quantile_disc(labor_hours, 0.5)
               - quantile_disc(-labor_hours, 0.5)) / 2 AS labour,
           (quantile_disc(shipping_delay_days, 0.5)
               - quantile_disc(-shipping_delay_days, 0.5)) / 2 AS delay
    FROM usable_reports GROUP BY project_id
)
SELECT report_id, project_id, date,
       coalesce(actual_daily_spend_usd, spend) AS actual_daily_spend_usd,
       coalesce(hw_cost_actual_usd, hardware) AS hw_cost_actual_usd,
       coalesce(labor_hours, labour) AS labor_hours,
       coalesce(shipping_delay_days, delay) AS shipping_delay_days
FROM usable_reports JOIN medians USING (project_id)
