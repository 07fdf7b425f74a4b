-- uses: accepted_reports
WITH reports AS (
    SELECT *, hw_cost_actual_usd::DECIMAL(28, 6) AS hardware,
           hardware - hw_cost_planned_usd::DECIMAL(28, 6) AS hardware_variance,
           planned + hardware_variance IS NOT NULL AS costed,
           labor_hours IS NOT NULL AND fleet_size > 0 AS staffed
    FROM accepted_reports
)
SELECT region, deployment_status, count(*) AS reports, count(*) FILTER (costed) AS costed_reports,
       coalesce(sum(hardware_variance) FILTER (costed), 0)::DOUBLE AS hw_variance_usd,
       coalesce(sum(actual - planned - hardware_variance), 0)::DOUBLE AS other_variance_usd,
       sum(hardware) FILTER (costed)::DOUBLE / nullif(sum(actual) FILTER (costed), 0)::DOUBLE AS hw_share,
       sum(labor_hours::DECIMAL(28, 6)) FILTER (staffed)::DOUBLE / sum(fleet_size) FILTER (staffed)
           AS labor_hours_per_unit
FROM reports GROUP BY region, deployment_status
