-- uses: accepted_reports
SELECT report_id, project_id, date,
       CASE WHEN planned IS NOT NULL
            THEN round_even((sum(planned) OVER so_far * 1000000)::HUGEINT / 1e4, 0) / 100
       END AS cumulative_planned_usd,
       round_even((sum(actual) OVER so_far * 1000000)::HUGEINT / 1e4, 0) / 100
           AS cumulative_actual_usd
FROM accepted_reports
WINDOW so_far AS (PARTITION BY project_id ORDER BY date, report_id)
