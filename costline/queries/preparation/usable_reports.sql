-- The reports that name a project and a real day.
-- uses: drop_invalid_dates
SELECT * FROM drop_invalid_dates WHERE project_id IS NOT NULL
