WITH steps AS (
    SELECT task_id, step_name, target_table,
           CASE WHEN count(*) FILTER (completed) > 0 THEN 'completed'
                WHEN count(completed) > 0 THEN 'pending' ELSE 'unknown' END AS state
    FROM task_steps
    GROUP BY ALL
)
SELECT target_table, step_name,
       count(*) FILTER (state = 'completed') AS n_completed,
       count(*) FILTER (state = 'pending') AS n_pending,
       count(*) FILTER (state = 'unknown') AS n_unknown,
       max(task_id) FILTER (state = 'pending') AS newest_pending_task,
       min(start_time) FILTER (state = 'pending') AS waiting_since
FROM steps LEFT JOIN task_board USING (task_id)
GROUP BY ALL
