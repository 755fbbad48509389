WITH sound AS {{sound_entries}}, candidates AS (
    SELECT entry_no, floor_id, department_id,
           entry_no = min(entry_no) OVER (PARTITION BY exhibition_id)
           AND entry_no = min(entry_no) OVER (PARTITION BY public_id) AS is_first
    FROM sound
    WHERE exhibition_id NOT IN (SELECT exhibition_id FROM exhibitions)
      AND public_id NOT IN (SELECT public_id FROM exhibitions)
)
SELECT entry_no, exhibition_id,
       CASE WHEN entry_no NOT IN (SELECT entry_no FROM sound) THEN 'invalid'
            WHEN is_first IS NULL THEN 'already_stored'
            WHEN is_first THEN 'inserted' ELSE 'repeated' END AS status,
       if(is_first, floor_id, NULL) AS floor_id, if(is_first, department_id, NULL) AS department_id
FROM exhibition_intake LEFT JOIN candidates USING (entry_no)
