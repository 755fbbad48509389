WITH presses AS MATERIALIZED {{stream_dedup}}
SELECT call.site, call.time_at AS assistance_at, min(urgent.time_at) AS first_emergency_at,
       count(*) AS emergencies
FROM presses AS call JOIN presses AS urgent
  ON urgent.site = call.site AND urgent.time_at > call.time_at
 AND epoch_us(urgent.time_at) <= epoch_us(call.time_at) + 600000000
WHERE call.request_type = 0 AND urgent.request_type = 1
GROUP BY call.site, call.time_at
