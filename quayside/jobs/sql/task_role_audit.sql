WITH RECURSIVE names AS (
    SELECT member_name AS name FROM role_members UNION SELECT role_name FROM role_members
), held AS (
    SELECT name AS holder, name AS held_role FROM names
    UNION
    SELECT holder, role_name FROM held JOIN role_members ON member_name = held_role
), claims AS (
    SELECT task_id, board.maintainer_user, board.maintainer_role AS task_role, sources.maintainer_role AS source_role
    FROM task_board AS board LEFT JOIN import_source AS sources USING (import_name)
), judged AS (
    SELECT task_id, maintainer_user,
           maintainer_user = task_role
               OR EXISTS (FROM held WHERE holder = maintainer_user AND held_role = task_role) AS holds_task_role,
           maintainer_user = source_role
               OR EXISTS (FROM held WHERE holder = maintainer_user AND held_role = source_role) AS holds_source_role
    FROM claims
)
SELECT * FROM judged WHERE NOT holds_task_role OR NOT holds_source_role
