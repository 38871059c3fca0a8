WITH RECURSIVE successors AS (
    SELECT building_code, successor_code FROM buildings WHERE building_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY building_code ORDER BY valid_from DESC NULLS LAST, successor_code NULLS LAST) = 1
), ends AS (
    SELECT building_code AS code, 'resolved' AS outcome FROM successors WHERE successor_code IS NULL
    UNION
    SELECT successor_code, 'dangling' FROM successors
    WHERE successor_code NOT IN (SELECT building_code FROM successors)
), backwards AS (
    SELECT code, outcome, code AS final_code, 0 AS n_hops FROM ends
    UNION ALL
    SELECT building_code, outcome, final_code, n_hops + 1 FROM backwards JOIN successors ON successor_code = code
)
SELECT building_code, coalesce(outcome, 'cycle') AS outcome, final_code, n_hops
FROM successors LEFT JOIN backwards ON code = building_code
