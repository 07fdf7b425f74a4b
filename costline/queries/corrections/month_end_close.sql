WITH versions AS (
    SELECT report_id, NULL AS changed_at, NULL AS change_id, received_at AS known_at,
           true AS states_report, date, project_id, actual_daily_spend_usd AS amount
    FROM raw_telemetry
    UNION ALL
    SELECT DISTINCT report_id, changed_at, change_id, greatest(changed_at, received_at),
           change_type = 'upsert', feed.date, feed.project_id, feed.actual_daily_spend_usd
    FROM telemetry_corrections AS feed LEFT JOIN raw_telemetry USING (report_id)
    WHERE change_type IN ('upsert', 'delete')
), postings AS (
    SELECT *, strftime(known_at, '%Y-%m') AS month,
           lead(month) OVER (PARTITION BY report_id ORDER BY changed_at NULLS FIRST, change_id)
               AS reversed_in,
           if(isfinite(amount), round_even(amount * 100, 0), NULL)::HUGEINT AS cents
    FROM versions
    QUALIFY states_report AND project_id <> '' AND isfinite(amount)
        AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
        AND try_cast(date AS DATE) IS NOT NULL
), journal AS (
    SELECT project_id, month, cents,
           CASE WHEN change_id IS NOT NULL THEN 'corrections'
                WHEN date[:7] < month THEN 'late' ELSE 'current' END AS category
    FROM postings
    UNION ALL
    SELECT project_id, reversed_in, -cents, 'corrections' FROM postings WHERE reversed_in IS NOT NULL
)
SELECT project_id, month, count(*) AS entries,
       coalesce(sum(cents) FILTER (category = 'current'), 0) / 100 AS current_usd,
       coalesce(sum(cents) FILTER (category = 'late'), 0) / 100 AS late_usd,
       coalesce(sum(cents) FILTER (category = 'corrections'), 0) / 100 AS corrections_usd,
       sum(sum(cents)) OVER (PARTITION BY project_id ORDER BY month) / 100 AS closing_usd
FROM journal GROUP BY project_id, month
