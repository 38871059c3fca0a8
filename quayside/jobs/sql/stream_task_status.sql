SELECT task_id, update_id, status, updated_at,
       coalesce(status <> 'completed' AND status NOT LIKE 'error%', true) AS active_task
FROM task_updates
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC, update_id DESC) = 1
