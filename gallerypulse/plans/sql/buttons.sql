SELECT 'rating' AS fact, rating_id AS kind_id, rating_value AS kind_value, description AS kind_label
FROM rating_kinds
UNION ALL
SELECT 'request', request_id, request_value, description FROM request_kinds
