WITH cells AS (
    SELECT 'floors' AS table_name, to_json(t) AS cells FROM floors AS t
    UNION ALL SELECT 'departments', to_json(t) FROM departments AS t
    UNION ALL SELECT 'rating_kinds', to_json(t) FROM rating_kinds AS t
    UNION ALL SELECT 'request_kinds', to_json(t) FROM request_kinds AS t
    UNION ALL SELECT 'exhibitions', to_json(t) FROM exhibitions AS t
    UNION ALL SELECT 'exhibition_ratings', to_json(t) FROM exhibition_ratings AS t
    UNION ALL SELECT 'exhibition_requests', to_json(t) FROM exhibition_requests AS t
)
SELECT table_name, column_name, count(cells) AS row_count,
       count(cells) - count(cells ->> column_name) AS null_count,
       count(DISTINCT cells ->> column_name) AS distinct_count
FROM information_schema.columns LEFT JOIN cells USING (table_name)
WHERE table_name IN ('floors', 'departments', 'rating_kinds', 'request_kinds', 'exhibitions',
                     'exhibition_ratings', 'exhibition_requests')
GROUP BY table_name, column_name
