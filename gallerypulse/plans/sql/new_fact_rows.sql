SELECT *
FROM {{staged_presses}} ANTI JOIN {{stored_presses}} USING (fact, time_at, exhibition_id, kind_id)
