WITH tasks AS (
    SELECT task_id, lag(task_id) OVER (ORDER BY task_id) AS earlier FROM (SELECT DISTINCT task_id FROM raw_leases)
), trimmed AS (
    SELECT task_id, row_no, nullif(trim(COLUMNS(* EXCLUDE (task_id, row_no, loaded_at)), ' '), '') FROM raw_leases
), leases AS (
    FROM trimmed WHERE lease_no IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY task_id, lease_no)
), cells AS (
    FROM leases UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (task_id, row_no, lease_no))))
), earlier_cells AS (
    SELECT tasks.task_id, lease_no, column_name, content, row_no FROM cells JOIN tasks ON cells.task_id = earlier
)
SELECT task_id, lease_no,
       CASE WHEN count(old.row_no) = 0 THEN 'added' WHEN count(new.row_no) = 0 THEN 'removed'
            ELSE 'changed' END AS change_kind,
       coalesce(list_sort(list(column_name) FILTER (old.row_no + new.row_no IS NOT NULL)), []) AS changed_columns
FROM cells AS new FULL JOIN earlier_cells AS old USING (task_id, lease_no, column_name)
WHERE old.row_no IS NULL OR new.row_no IS NULL OR old.content IS DISTINCT FROM new.content
GROUP BY task_id, lease_no
