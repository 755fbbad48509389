WITH entries AS (
    SELECT exhibition_id, public_id, true AS is_stored FROM exhibitions
    UNION ALL SELECT exhibition_id, public_id, false FROM exhibition_intake
), keys AS (
    SELECT 'exhibition_id' AS key_name, exhibition_id, is_stored FROM entries
    WHERE exhibition_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'public_id' AS key_name, public_id, is_stored FROM entries WHERE public_id IS NOT NULL
    UNION ALL BY NAME
    SELECT fact AS key_name, exhibition_id, time_at, kind_id, fact_id IS NOT NULL AS is_stored
    FROM (FROM {{stored_presses}} UNION ALL BY NAME FROM {{staged_presses}})
    WHERE exhibition_id IS NOT NULL AND time_at IS NOT NULL AND kind_id IS NOT NULL
)
SELECT key_name, exhibition_id, public_id, time_at, kind_id,
       count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_waiting
FROM keys
GROUP BY ALL
HAVING count(*) > 1
