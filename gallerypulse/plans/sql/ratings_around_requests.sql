SELECT exhibition_request_id, request.exhibition_id,
       count(score) FILTER (rating.time_at < request.time_at) AS ratings_before,
       avg(score) FILTER (rating.time_at < request.time_at) AS mean_before,
       count(score) FILTER (rating.time_at > request.time_at) AS ratings_after,
       avg(score) FILTER (rating.time_at > request.time_at) AS mean_after
FROM exhibition_requests AS request
LEFT JOIN {{scored_ratings}} AS rating
  ON rating.exhibition_id = request.exhibition_id
 AND epoch_us(rating.time_at) >= epoch_us(request.time_at) - 600000000
 AND epoch_us(rating.time_at) <= epoch_us(request.time_at) + 600000000
WHERE request.time_at IS NOT NULL
GROUP BY ALL
