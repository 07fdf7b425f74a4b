-- uses: usable_reports, standardize_text
WITH lags AS (
    SELECT tidy.region, strftime(date, '%Y-%m') AS month, received_at::DATE - date AS lag
    FROM usable_reports JOIN standardize_text AS tidy USING (report_id)
)
SELECT region, month, count(*) AS reports, count(*) FILTER (lag > 1) AS late_reports,
       sum(lag) / count(*) AS mean_lag_days, quantile_cont(lag, 0.95::DOUBLE) AS p95_lag_days,
       max(lag) AS max_lag_days
FROM lags GROUP BY region, month
