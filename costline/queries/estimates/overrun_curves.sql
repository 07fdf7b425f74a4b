-- The curves that are compared and clustered.
-- uses: peer_overrun_bands
SELECT project_id, list(least(0.5, greatest(-0.5, overrun_pct)) ORDER BY tenth) AS curve
FROM peer_overrun_bands GROUP BY project_id HAVING count(*) = 10
