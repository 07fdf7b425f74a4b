SELECT project_id, start_date + day_offset::INTEGER AS date, day_offset,
       day_offset / (end_date - start_date) AS progress
FROM (SELECT *, unnest(range(end_date - start_date)) AS day_offset FROM projects)
