SELECT exhibition_rating_id, exhibition_id, time_at, timezone('UTC', time_at)::DATE AS event_date,
       rating_value AS score
FROM exhibition_ratings JOIN rating_kinds USING (rating_id)
WHERE time_at IS NOT NULL
