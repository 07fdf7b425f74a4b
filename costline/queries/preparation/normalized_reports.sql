-- Every raw report with its date parsed and one kind of missing value.
-- uses: parse_dates
SELECT report_id, parsed.date,
       nullif(project_id, '') AS project_id,
       nullif(client, '') AS client,
       nullif(region, '') AS region,
       fleet_size,
       nullif(deployment_status, '') AS deployment_status,
       if(isfinite(planned_daily_spend_usd), planned_daily_spend_usd, NULL) AS planned_daily_spend_usd,
       if(isfinite(actual_daily_spend_usd), actual_daily_spend_usd, NULL) AS actual_daily_spend_usd,
       if(isfinite(hw_cost_actual_usd), hw_cost_actual_usd, NULL) AS hw_cost_actual_usd,
       if(isfinite(hw_cost_planned_usd), hw_cost_planned_usd, NULL) AS hw_cost_planned_usd,
       if(isfinite(labor_hours), labor_hours, NULL) AS labor_hours,
       if(isfinite(shipping_delay_days), shipping_delay_days, NULL) AS shipping_delay_days,
       if(isfinite(cumulative_planned_usd), cumulative_planned_usd, NULL) AS cumulative_planned_usd,
       if(isfinite(cumulative_actual_usd), cumulative_actual_usd, NULL) AS cumulative_actual_usd,
       is_spike_day, received_at
FROM raw_telemetry JOIN parse_dates AS parsed USING (report_id)
