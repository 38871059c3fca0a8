WITH successors AS (
    SELECT building_code, successor_code FROM buildings WHERE building_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY building_code ORDER BY valid_from DESC NULLS LAST, successor_code NULLS LAST) = 1
), leases AS (
    SELECT task_id, row_no, nullif(trim(left(unit_ref, 10), ' '), '') AS old_code FROM raw_leases
)
SELECT task_id, row_no, old_code, coalesce(successor_code, old_code) AS new_code,
       coalesce(successor_code <> old_code, false) AS remapped
FROM leases LEFT JOIN successors ON building_code = old_code
