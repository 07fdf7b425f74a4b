-- uses: executive_summary
SELECT CASE grouping(region, client) WHEN 0 THEN 'client' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region, client, count(*) AS project_count,
       sum(health_score::DECIMAL(28, 6))::DOUBLE / count(health_score) AS avg_health_score,
       count(*) FILTER (health_score >= 90) AS excellent,
       count(*) FILTER (health_score >= 75 AND health_score < 90) AS good,
       count(*) FILTER (health_score >= 60 AND health_score < 75) AS at_risk,
       count(*) FILTER (health_score < 60) AS critical,
       count(*) FILTER (health_score IS NULL) AS unscored
FROM executive_summary GROUP BY ROLLUP (region, client)
