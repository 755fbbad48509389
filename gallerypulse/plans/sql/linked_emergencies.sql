WITH RECURSIVE emergencies AS (
    SELECT exhibition_request_id AS id, time_at, epoch_us(time_at) AS micros, floor_id,
           department_id
    FROM exhibition_requests JOIN request_kinds USING (request_id)
    JOIN exhibitions USING (exhibition_id)
    WHERE time_at IS NOT NULL AND request_value = 1
), links AS MATERIALIZED (
    SELECT a.id, b.id AS neighbour
    FROM emergencies AS a JOIN emergencies AS b
      ON b.micros >= a.micros - 300000000 AND b.micros <= a.micros + 300000000
    WHERE a.floor_id = b.floor_id OR a.department_id = b.department_id
), reached(id, other) AS (
    SELECT id, id FROM emergencies
    UNION
    SELECT reached.id, neighbour FROM reached JOIN links ON links.id = other
)
SELECT reached.id AS exhibition_request_id, min(other) AS incident_id, count(*) AS incident_size,
       count(DISTINCT floor_id) AS incident_floors, min(time_at) AS started_at
FROM reached JOIN emergencies ON emergencies.id = other
GROUP BY reached.id
