-- uses: accepted_reports, daily_spend
SELECT project_id, date, reports, planned::DOUBLE AS planned_usd, actual::DOUBLE AS actual_usd,
       planned_daily_baseline
FROM daily_spend
JOIN (SELECT project_id, sum(planned)::DOUBLE / count(planned) AS planned_daily_baseline
      FROM accepted_reports GROUP BY project_id) USING (project_id)
