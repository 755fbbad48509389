WITH daily AS (
    SELECT exhibition_id, timezone('UTC', time_at)::DATE AS event_date, count(*) AS requests
    FROM exhibition_requests WHERE time_at IS NOT NULL GROUP BY ALL
), baseline AS (
    SELECT today.exhibition_id, today.event_date, today.requests, coalesce(earlier.requests, 0) AS n
    FROM (SELECT *, unnest(range(1, 29))::INT AS days_back FROM daily) AS today
    LEFT JOIN daily AS earlier
      ON earlier.exhibition_id = today.exhibition_id
          AND earlier.event_date = today.event_date - days_back
)
SELECT exhibition_id, event_date, requests, avg(n) AS baseline_mean, stddev_pop(n) AS baseline_sd,
       (requests - avg(n)) / stddev_pop(n) AS z_score
FROM baseline
GROUP BY exhibition_id, event_date, requests
HAVING requests >= 3 AND max(n) > min(n) AND 28 * requests > sum(n)
   AND (28 * requests - sum(n)) * (28 * requests - sum(n)) > 9 * (28 * sum(n * n) - sum(n) * sum(n))
