-- uses: executive_summary
WITH RECURSIVE chains AS (
    SELECT project_id AS member, project_id, parent_project_id, [project_id] AS visited FROM projects
    UNION ALL
    SELECT member, parent.project_id, parent.parent_project_id, visited || [parent.project_id]
    FROM chains JOIN projects AS parent ON parent.project_id = chains.parent_project_id
    WHERE NOT list_contains(visited, parent.project_id)
)
SELECT chains.project_id, count(*) AS member_count, max(len(visited)) - 1 AS max_depth,
       count(latest.project_id) AS reporting_members,
       count(*) FILTER (is_critical_overrun) AS critical_members,
       coalesce(sum(cumulative_actual_usd::DECIMAL(28, 6)), 0)::DOUBLE AS actual_usd,
       coalesce(sum(total_planned_usd::DECIMAL(28, 6)), 0)::DOUBLE AS planned_usd,
       actual_usd / nullif(planned_usd, 0) - 1 AS overrun
FROM chains LEFT JOIN executive_summary AS latest ON latest.project_id = member
GROUP BY chains.project_id
