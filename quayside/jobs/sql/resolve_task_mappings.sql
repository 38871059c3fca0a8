WITH specs AS (
    SELECT import_name, target_table,
           string_agg(target_column || '::' || target_type, ', ' ORDER BY column_order NULLS LAST, target_column)
               AS column_spec,
           list(check_expression ORDER BY column_order NULLS LAST, target_column)
               FILTER (check_expression IS NOT NULL) AS patterns,
           list(DISTINCT lookup_table) FILTER (lookup_table || lookup_column IS NOT NULL) AS lookup_tables
    FROM column_router
    JOIN table_router USING (import_name, target_table)
    LEFT JOIN rgx_lib USING (rgx_check_name)
    WHERE import_name IN (SELECT import_name FROM import_source)
    GROUP BY import_name, target_table
)
SELECT task_id, target_table, target_table || '_' || task_id AS staged_table,
       coalesce(status <> 'completed' AND status NOT LIKE 'error%', true) AS active_task,
       column_spec, coalesce(patterns, []) AS patterns, coalesce(list_sort(lookup_tables), []) AS lookup_tables
FROM task_board JOIN specs USING (import_name)
