WITH RECURSIVE held AS (
    SELECT 'lead_analyst' AS held_role
    UNION
    SELECT role_name FROM held JOIN role_members ON member_name = held_role
), walks AS (
    SELECT 'lead_analyst' AS maintainer_role, 0 AS depth
    UNION
    SELECT role_name, depth + 1 FROM walks JOIN role_members ON member_name = maintainer_role
    WHERE depth < (SELECT count(*) FROM held)
)
SELECT task_id, import_name, status, maintainer_role, min(depth) AS grant_depth
FROM task_board JOIN walks USING (maintainer_role)
GROUP BY ALL
