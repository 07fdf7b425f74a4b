-- uses: burn_metrics, burn_metrics of corrected_reports
SELECT month, count(earlier.date) AS old_rows, count(later.date) AS new_rows,
       count(*) FILTER (earlier.date IS NULL) AS added_rows,
       count(*) FILTER (later.date IS NULL) AS removed_rows,
       count(*) FILTER (earlier.is_critical_overrun <> later.is_critical_overrun
                        OR earlier.is_warning_overrun <> later.is_warning_overrun) AS reflagged_rows,
       coalesce(sum(earlier.actual_daily_spend_usd::DECIMAL(28, 6)), 0)::DOUBLE AS old_actual_usd,
       coalesce(sum(later.actual_daily_spend_usd::DECIMAL(28, 6)), 0)::DOUBLE AS new_actual_usd
FROM burn_metrics AS earlier
FULL JOIN burn_metrics_of_corrected_reports AS later USING (report_id, month)
GROUP BY month
