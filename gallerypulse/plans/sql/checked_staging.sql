-- The staged presses, each with whether it could be stored.
SELECT staged.*, coalesce(time_at <= TIMESTAMPTZ '2025-05-04 17:05:00+00' AND kind_value IS NOT NULL
                          AND exhibition_id IN (SELECT exhibition_id FROM exhibitions), false)
                              AS is_sound
FROM {{staged_presses}} AS staged LEFT JOIN {{buttons}} USING (fact, kind_id)
