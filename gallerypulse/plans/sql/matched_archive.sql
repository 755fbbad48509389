-- The archived presses that pass all lookups, repeats included.
WITH timed AS (SELECT * FROM {{route_presses}} WHERE kind_id IS NOT NULL)
SELECT batch_id, route AS fact, time_at, site AS exhibition_id, kind_id
FROM timed LEFT JOIN {{iso_times}} USING (at_text)
