WITH calls AS (
    SELECT floor_id, request_value, timezone('UTC', time_at) AS clock,
           count(*) OVER (PARTITION BY floor_id) AS on_floor,
           count(*) OVER (PARTITION BY floor_id, date_trunc('hour', timezone('UTC', time_at)))
               AS in_hour
    FROM exhibition_requests JOIN request_kinds USING (request_id)
    JOIN exhibitions USING (exhibition_id)
    WHERE time_at IS NOT NULL AND request_value IN (0, 1)
)
SELECT floor_id, isodow(clock)::INT AS iso_weekday, hour(clock)::INT AS hour_of_day,
       count(*) FILTER (request_value = 0) AS assistance,
       count(*) FILTER (request_value = 1) AS emergencies,
       max(in_hour) AS busiest_day_requests, count(*) / max(on_floor) AS floor_share
FROM calls
GROUP BY ALL
