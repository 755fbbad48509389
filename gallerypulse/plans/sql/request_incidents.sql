WITH calls AS (
    SELECT *, coalesce(epoch_us(time_at) - epoch_us(lag(time_at) OVER in_order) > 300000000, true)
               AS opens
    FROM exhibition_requests JOIN request_kinds USING (request_id)
    WHERE time_at IS NOT NULL AND request_value IN (0, 1)
    WINDOW in_order AS (PARTITION BY exhibition_id ORDER BY time_at, exhibition_request_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY exhibition_id ORDER BY time_at,
               exhibition_request_id) AS incident
    FROM calls
)
SELECT exhibition_id, min(time_at) AS started_at, max(time_at) AS ended_at,
       min(exhibition_request_id) FILTER (opens) AS first_request_id,
       count(*) FILTER (request_value = 0) AS assistance,
       count(*) FILTER (request_value = 1) AS emergencies
FROM numbered
GROUP BY exhibition_id, incident
