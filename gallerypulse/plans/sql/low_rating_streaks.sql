WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY exhibition_id ORDER BY time_at, exhibition_rating_id)
              - row_number() OVER (PARTITION BY exhibition_id, score <= 1
                                   ORDER BY time_at, exhibition_rating_id) AS island
    FROM {{scored_ratings}}
)
SELECT first(exhibition_rating_id ORDER BY time_at, exhibition_rating_id) AS first_rating_id,
       exhibition_id,
       min(time_at) AS started_at, max(time_at) AS ended_at, count(*) AS ratings
FROM islands
WHERE score <= 1
GROUP BY exhibition_id, island
HAVING count(*) >= 3
