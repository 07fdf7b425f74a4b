-- uses: usable_reports
WITH strays AS (
    SELECT project_id, count(*) AS reports,
           coalesce(sum(actual_daily_spend_usd::DECIMAL(28, 6)), 0)::DOUBLE AS reported_usd
    FROM usable_reports ANTI JOIN projects USING (project_id) GROUP BY project_id
)
SELECT strays.*, count(listed.project_id) AS candidates,
       if(count(listed.project_id) = 1, min(listed.project_id), NULL) AS suggested_project_id
FROM strays LEFT JOIN projects AS listed
  ON nullif(upper(regexp_replace(strays.project_id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '')
   = upper(regexp_replace(listed.project_id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
GROUP BY ALL
