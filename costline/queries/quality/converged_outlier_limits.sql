-- uses: usable_reports
WITH RECURSIVE amounts AS (
    SELECT project_id, actual_daily_spend_usd AS amount FROM usable_reports WHERE amount IS NOT NULL
), passes AS (
    SELECT project_id, 0::BIGINT AS rounds, count(*) AS kept_count, 0::BIGINT AS removed_count,
           favg(amount) AS kept_mean, stddev_samp(amount) AS kept_stddev,
           min(amount) AS kept_min, max(amount) AS kept_max
    FROM amounts GROUP BY project_id
    UNION ALL
    SELECT project_id, rounds + 1, count(*), kept_count + removed_count - count(*),
           favg(amount), stddev_samp(amount), min(amount), max(amount)
    FROM passes JOIN amounts USING (project_id)
    WHERE kept_min < kept_max AND amount BETWEEN kept_min AND kept_max
      AND abs(amount - kept_mean) <= 3 * kept_stddev
    GROUP BY project_id, rounds, kept_count, removed_count
    HAVING count(*) < kept_count
)
SELECT * FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY project_id)
