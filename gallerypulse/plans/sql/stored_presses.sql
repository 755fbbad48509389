SELECT 'rating' AS fact, time_at, exhibition_id, rating_id AS kind_id,
       exhibition_rating_id AS fact_id
FROM exhibition_ratings
UNION ALL
SELECT 'request', time_at, exhibition_id, request_id, exhibition_request_id FROM exhibition_requests
