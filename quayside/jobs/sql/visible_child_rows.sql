WITH RECURSIVE names AS (
    SELECT member_name AS name FROM role_members UNION SELECT role_name FROM role_members
), held AS (
    SELECT name AS holder, name AS held_role FROM names
    UNION
    SELECT holder, role_name FROM held JOIN role_members ON member_name = held_role
), sources AS (
    SELECT import_name AS source, maintainer_role,
           (SELECT count(*) FROM table_router WHERE import_name = own.import_name) AS targets,
           (SELECT count(*) FROM column_router WHERE import_name = own.import_name) AS mapped,
           (SELECT count(*) FROM task_steps WHERE import_name = own.import_name) AS steps
    FROM import_source AS own
)
SELECT holder AS reader, coalesce(list_sort(list(source) FILTER (source IS NOT NULL)), []) AS sources,
       coalesce(sum(targets), 0)::bigint AS n_targets, coalesce(sum(mapped), 0)::bigint AS n_columns,
       coalesce(sum(steps), 0)::bigint AS n_step_rows
FROM held LEFT JOIN sources ON maintainer_role = held_role
GROUP BY holder
