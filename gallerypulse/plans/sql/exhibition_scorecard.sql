WITH ratings AS (
    SELECT exhibition_id, count(*) AS n, avg(rating_value) AS mean_score,
           list(rating_value ORDER BY rating_value)[(count(*) + 1) // 2] AS median_score,
           avg((rating_value <= 1)::INT) AS low_share
    FROM exhibition_ratings JOIN rating_kinds USING (rating_id)
    GROUP BY exhibition_id
), requests AS (
    SELECT exhibition_id, count(*) FILTER (request_value = 0) AS calls,
           count(*) FILTER (request_value = 1) AS urgent
    FROM exhibition_requests JOIN request_kinds USING (request_id)
    GROUP BY exhibition_id
)
SELECT exhibition_id, exhibition_name, coalesce(n, 0) AS ratings, mean_score, median_score,
       low_share,
       coalesce(calls, 0) AS assistance, coalesce(urgent, 0) AS emergencies,
       100 * (assistance + emergencies) / n AS requests_per_100_ratings
FROM exhibitions LEFT JOIN ratings USING (exhibition_id) LEFT JOIN requests USING (exhibition_id)
