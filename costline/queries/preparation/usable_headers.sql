-- The column names of each file whose first line lists exactly the telemetry fields.
SELECT file_name, string_split(regexp_replace(line_text, '^\x{FEFF}', ''), ',') AS names
FROM telemetry_csv_lines
WHERE line_no = 1 AND list_sort(names) = list_sort([
    'date', 'project_id', 'client', 'region', 'fleet_size', 'deployment_status',
    'planned_daily_spend_usd', 'actual_daily_spend_usd', 'hw_cost_actual_usd',
    'hw_cost_planned_usd', 'labor_hours', 'shipping_delay_days', 'cumulative_planned_usd',
    'cumulative_actual_usd', 'is_spike_day'])
