SELECT DISTINCT site, time_at, exhibition_name, floor_name, department_name
FROM {{valid_events}} LEFT JOIN {{places}} ON site = exhibition_id
WHERE val = -1 AND request_type = 1
