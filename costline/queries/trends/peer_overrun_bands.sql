-- uses: staged_reports, executive_summary
WITH points AS (
    SELECT project_id, tenth, latest.region,
           last(staged.overrun_pct ORDER BY date, report_id) AS overrun_pct
    FROM staged_reports AS staged JOIN executive_summary AS latest USING (project_id)
    WHERE staged.overrun_pct IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER peers AS peer_count, median(overrun_pct) OVER peers AS peer_median,
       quantile_cont(overrun_pct, 0.9::DOUBLE) OVER peers AS peer_p90,
       (rank() OVER (peers ORDER BY overrun_pct) - 1) / peer_count AS share_below
FROM points WINDOW peers AS (PARTITION BY region, tenth)
