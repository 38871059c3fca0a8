WITH items AS (
    SELECT 'column_router' AS table_name, NULL::bigint AS task_id, target_column AS item_name,
           import_name AS old_source, target_table AS old_target
    FROM column_router
    UNION ALL
    SELECT 'task_steps', task_id, step_name, import_name, target_table FROM task_steps
)
SELECT table_name, task_id, item_name,
       if(old_source = 'rent_ledger', 'rent_book', old_source) AS import_name,
       CASE old_target WHEN 'ledger.postings' THEN 'ledger.entries' WHEN 'market.class_a' THEN 'market.class_b'
            WHEN 'market.class_b' THEN 'market.class_a' ELSE old_target END AS target_table,
       import_name <> old_source OR target_table <> old_target AS renamed
FROM items
