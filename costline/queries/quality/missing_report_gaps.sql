-- uses: usable_reports, expand_project_calendar
WITH missed AS (
    SELECT project_id, date,
           day_offset - row_number() OVER (PARTITION BY project_id ORDER BY date) AS gap
    FROM expand_project_calendar ANTI JOIN usable_reports USING (project_id, date)
    WHERE project_id IN (SELECT project_id FROM usable_reports)
      AND date <= (SELECT max(date) FROM usable_reports)
)
SELECT project_id, min(date) AS gap_start, max(date) AS gap_end, count(*) AS gap_days
FROM missed GROUP BY project_id, gap
