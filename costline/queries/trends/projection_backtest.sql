-- uses: staged_reports, executive_summary
WITH errors AS (
    SELECT tenth, staged.projected_final_spend_usd / nullif(latest.cumulative_actual_usd, 0) - 1 AS error
    FROM staged_reports AS staged JOIN executive_summary AS latest USING (project_id)
    QUALIFY row_number() OVER (PARTITION BY project_id, tenth ORDER BY date DESC, report_id DESC) = 1
)
SELECT tenth, count(*) AS project_count, favg(error) AS mean_error,
       favg(abs(error)) AS mean_abs_error, median(abs(error)) AS median_abs_error
FROM errors WHERE error IS NOT NULL GROUP BY tenth
