WITH RECURSIVE held AS (
    SELECT 'lead_analyst' AS held_role
    UNION
    SELECT role_name FROM held JOIN role_members ON member_name = held_role
), effective AS (
    FROM held WHERE held_role IN ('desk_finance', 'desk_letting', 'desk_energy', 'lead_analyst')
)
SELECT task_id, import_name, row_number() OVER (PARTITION BY import_name ORDER BY task_id DESC) AS list_position,
       maintainer_role, strftime(start_time, '%Y/%m/%d %H:%M') AS started, status
FROM task_board
WHERE maintainer_role IN (FROM effective)
  AND import_name IN (SELECT import_name FROM import_source WHERE maintainer_role IN (FROM effective))
