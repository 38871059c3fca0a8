WITH used AS (
    SELECT task_id, nullif(trim(left(unit_ref, 10), ' '), '') AS code, nullif(trim(postcode, ' '), '') AS post
    FROM raw_leases
), judged AS (
    SELECT *,
           code IS NOT NULL AND NOT EXISTS (FROM buildings WHERE building_code = code) AS is_unknown,
           code IS NOT NULL AND NOT EXISTS (FROM buildings WHERE building_code = code AND is_active) AS is_inactive,
           post IS NOT NULL AND NOT EXISTS (FROM buildings WHERE postcode = post) AS is_unplaced
    FROM used
)
SELECT task_id,
       coalesce(list_sort(list(DISTINCT code) FILTER (is_unknown)), []) AS unknown_buildings,
       coalesce(list_sort(list(DISTINCT code) FILTER (is_inactive)), []) AS inactive_buildings,
       coalesce(list_sort(list(DISTINCT post) FILTER (is_unplaced)), []) AS unknown_postcodes
FROM judged
GROUP BY task_id
