WITH windows AS (
    SELECT floor_id, site, request_type,
           time_bucket(INTERVAL 5 MINUTE, timezone('UTC', time_at)) - to_minutes(unnest([0, 5, 10]))
               AS opens
    FROM {{stream_dedup}} JOIN exhibitions ON site = exhibition_id
    WHERE val = -1
)
SELECT floor_id, timezone('UTC', opens) AS window_start,
       timezone('UTC', opens + INTERVAL 15 MINUTE) AS window_end,
       count(*) AS requests, count(*) FILTER (request_type = 1) AS emergencies,
       count(DISTINCT site) AS sites
FROM windows
GROUP BY ALL
HAVING count(*) >= 3
