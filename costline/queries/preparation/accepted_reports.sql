-- The cleaned reports with a valid spend, and their two daily amounts as exact decimals.
-- uses: clean_telemetry
SELECT *, planned_daily_spend_usd::DECIMAL(28, 6) AS planned,
       actual_daily_spend_usd::DECIMAL(28, 6) AS actual
FROM clean_telemetry
WHERE actual_daily_spend_usd BETWEEN 0 AND 1e18 AND coalesce(abs(planned_daily_spend_usd), 0) <= 1e18
