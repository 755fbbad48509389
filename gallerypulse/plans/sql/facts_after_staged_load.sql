-- The ids of new rows are open, so they are null here.
SELECT fact, time_at, exhibition_id, kind_id, false AS is_new, fact_id FROM {{stored_presses}}
UNION ALL
SELECT *, true, NULL
FROM {{sound_batches}} ANTI JOIN {{stored_presses}} USING (fact, time_at, exhibition_id, kind_id)
