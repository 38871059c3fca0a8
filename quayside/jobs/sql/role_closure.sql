WITH RECURSIVE names AS (
    SELECT member_name AS name FROM role_members UNION SELECT role_name FROM role_members
), held AS (
    SELECT name AS holder, name AS held_role FROM names
    UNION
    SELECT holder, role_name FROM held JOIN role_members ON member_name = held_role
)
SELECT holder, list_sort(list(held_role)) AS roles, count(*)::int AS n_roles FROM held GROUP BY holder
