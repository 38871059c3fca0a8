WITH RECURSIVE edges AS (
    SELECT DISTINCT target_table AS child, lookup_table AS parent
    FROM column_router JOIN table_router USING (target_table, import_name)
    WHERE lookup_column IS NOT NULL AND lookup_table <> target_table
      AND lookup_table IN (SELECT target_table FROM table_router)
), walks AS (
    SELECT target_table, target_table AS reached, 0 AS depth FROM table_router
    UNION
    SELECT target_table, parent, depth + 1 FROM walks JOIN edges ON child = reached
    WHERE depth < (SELECT count(*) FROM table_router)
)
SELECT target_table,
       CASE WHEN max(depth) < (SELECT count(*) FROM table_router) THEN max(depth) END AS load_level,
       coalesce(list_sort(list(DISTINCT reached) FILTER (reached <> target_table)), []) AS needs
FROM walks
GROUP BY target_table
