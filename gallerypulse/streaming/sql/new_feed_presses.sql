SELECT * FROM {{feed_presses}}
EXCEPT
SELECT fact, time_at, exhibition_id, kind_id FROM {{stored_presses}}
