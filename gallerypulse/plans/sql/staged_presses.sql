SELECT batch_id, 'rating' AS fact, time_at, exhibition_id, rating_id AS kind_id FROM rating_staging
UNION ALL
SELECT batch_id, 'request', time_at, exhibition_id, request_id FROM request_staging
