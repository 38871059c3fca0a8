WITH latest AS (
    FROM task_updates QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC, update_id DESC) = 1
), tasks AS (
    SELECT board.* REPLACE (if(update_id IS NULL, board.status, latest.status) AS status), updated_at
    FROM task_board AS board LEFT JOIN latest USING (task_id)
)
SELECT (SELECT max(task_id) FROM task_board) + row_number() OVER (ORDER BY tasks.task_id) AS task_id,
       tasks.task_id AS retry_of, import_name, TIMESTAMP '2026-01-01 03:00' AS start_time,
       'svc_scheduler' AS maintainer_user, maintainer_role
FROM tasks
WHERE status LIKE 'error%' AND import_name IN (SELECT import_name FROM import_source)
