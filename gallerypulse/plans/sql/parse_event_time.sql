WITH timed AS (SELECT * FROM button_presses)
SELECT batch_id, at_text, time_at, wall_time,
       time_at > TIMESTAMPTZ '2025-05-04 17:05:00+00' AS is_future,
       wall_time BETWEEN '08:45:00.000000' AND '18:15:00.000000' AS in_hours
FROM timed LEFT JOIN {{iso_times}} USING (at_text)
