WITH presses AS (
    SELECT DISTINCT kiosk_key, time_at, site, val, request_type FROM {{valid_events}}
    WHERE kiosk_key IS NOT NULL
), gaps AS (
    SELECT *, epoch_us(time_at) - epoch_us(lag(time_at)
               OVER (PARTITION BY kiosk_key ORDER BY time_at)) AS gap
    FROM presses
), numbered AS (
    SELECT *, count(*) FILTER (gap > 120000000) OVER (PARTITION BY kiosk_key ORDER BY time_at)
               AS visit FROM gaps
)
SELECT kiosk_key, min(time_at) AS started_at, max(time_at) AS ended_at,
       count(*) FILTER (val >= 0) AS ratings,
       count(*) FILTER (val = -1) AS requests, avg(val) FILTER (val >= 0) AS mean_score
FROM numbered
GROUP BY kiosk_key, visit
