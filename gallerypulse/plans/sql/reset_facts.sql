WITH dimensions AS (
    SELECT 'floors' AS table_name, count(*) AS n, min(floor_id) AS min_id FROM floors
    UNION ALL SELECT 'departments', count(*), min(department_id) FROM departments
    UNION ALL SELECT 'rating_kinds', count(*), min(rating_id) FROM rating_kinds
    UNION ALL SELECT 'request_kinds', count(*), min(request_id) FROM request_kinds
    UNION ALL SELECT 'exhibitions', count(*), min(exhibition_id) FROM exhibitions
), facts AS (
    SELECT 'exhibition_' || name || 's' AS table_name,
           (SELECT count(*) FROM {{stored_presses}} WHERE fact = name) AS stored,
           (SELECT count(*) FROM {{sound_batches}} WHERE fact = name) AS loaded
    FROM (VALUES ('rating'), ('request')) AS names(name)
)
SELECT table_name, n AS rows_before, n AS rows_after_reset, n AS rows_after_reload, min_id
FROM dimensions
UNION ALL
SELECT table_name, stored, 0, loaded, if(loaded > 0, 1, NULL) FROM facts
