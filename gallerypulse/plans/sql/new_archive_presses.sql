SELECT fact, time_at, exhibition_id, kind_id, min(batch_id) AS first_batch_id
FROM {{matched_archive}} ANTI JOIN {{stored_presses}} USING (fact, time_at, exhibition_id, kind_id)
WHERE time_at <= TIMESTAMPTZ '2025-05-04 17:05:00+00'
GROUP BY ALL
