WITH latest AS (
    FROM task_updates QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC, update_id DESC) = 1
), tasks AS (
    SELECT board.* REPLACE (if(update_id IS NULL, board.status, latest.status) AS status), updated_at
    FROM task_board AS board LEFT JOIN latest USING (task_id)
)
SELECT task_id, import_name, status, coalesce(updated_at, start_time) AS status_at,
       (SELECT count(DISTINCT update_id) FROM task_updates WHERE task_updates.task_id = tasks.task_id) AS n_updates,
       coalesce(status <> 'completed' AND status NOT LIKE 'error%', true) AS active_task
FROM tasks
