WITH needed AS (
    SELECT import_name, 'import_tmp' AS schema_name, NULL AS target_table FROM import_source
    UNION ALL
    SELECT import_name,
           translate(coalesce(nullif(regexp_extract(target_table, '^([^.]*)[.]', 1), ''), 'default'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           target_table
    FROM table_router
)
SELECT target_host, target_port, target_database, schema_name,
       coalesce(list_sort(list(target_table) FILTER (target_table IS NOT NULL)), []) AS target_tables
FROM needed JOIN import_source USING (import_name)
GROUP BY ALL
