WITH phases AS (
    SELECT task_id, status, lead(status) OVER in_order AS next_status,
           (epoch_us(lead(updated_at) OVER in_order) - epoch_us(updated_at)) / 1e6 AS seconds
    FROM (SELECT DISTINCT * FROM task_updates)
    WINDOW in_order AS (PARTITION BY task_id ORDER BY updated_at, update_id)
)
SELECT import_name, phases.status, count(*) AS n_phases, count(*) FILTER (next_status LIKE 'error%') AS n_failed,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM phases JOIN task_board USING (task_id)
WHERE seconds IS NOT NULL
GROUP BY ALL
