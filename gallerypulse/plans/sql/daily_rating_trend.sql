WITH scored AS {{scored_ratings}}, pairs AS (
    SELECT days.*, days.event_date - scored.event_date AS age, score
    FROM (SELECT DISTINCT exhibition_id, event_date FROM scored) AS days
    JOIN scored USING (exhibition_id)
)
SELECT exhibition_id, event_date, count(*) FILTER (age = 0) AS ratings,
       avg(score) FILTER (age = 0) AS mean_score,
       count(*) FILTER (age BETWEEN 0 AND 6) AS ratings_7d,
       avg(score) FILTER (age BETWEEN 0 AND 6) AS mean_7d,
       avg(score) FILTER (age BETWEEN 7 AND 13) AS previous_mean_7d
FROM pairs
GROUP BY ALL
