WITH latest AS (
    FROM task_updates QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC, update_id DESC) = 1
), tasks AS (
    SELECT board.* REPLACE (if(update_id IS NULL, board.status, latest.status) AS status), updated_at
    FROM task_board AS board LEFT JOIN latest USING (task_id)
), registry AS (
    SELECT task_id, import_name, '' AS target_table, 'raw' AS kind,
           'import_tmp.' || import_name || '_' || task_id AS table_path
    FROM task_steps
    UNION
    SELECT task_id, import_name, target_table, unnest(['staged', 'regex_report', 'lookup_report']),
           target_table || '_' || task_id || unnest(['', '_rgx', '_fk'])
    FROM task_steps
)
SELECT task_id, registry.import_name, kind, table_path
FROM registry LEFT JOIN import_source USING (import_name) LEFT JOIN tasks USING (task_id)
WHERE (status = 'completed' AND debugmode IS NOT TRUE) IS NOT TRUE
  AND (status LIKE 'error%' AND target_table LIKE 'ledger.%') IS NOT TRUE
  AND registry.import_name <> 'meter_feed'
