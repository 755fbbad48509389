SELECT DISTINCT time_at, site, val, request_type FROM {{valid_events}}
