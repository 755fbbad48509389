WITH fresh AS (
    SELECT time_at, exhibition_id, rating_id, min(batch_id) AS batch_id
    FROM rating_staging ANTI JOIN exhibition_ratings USING (time_at, exhibition_id, rating_id)
    WHERE time_at IS NOT NULL AND exhibition_id IS NOT NULL AND rating_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT coalesce(max(exhibition_rating_id), 0) FROM exhibition_ratings)
          + row_number() OVER (ORDER BY batch_id, time_at, exhibition_id, rating_id)
              AS exhibition_rating_id
FROM fresh
