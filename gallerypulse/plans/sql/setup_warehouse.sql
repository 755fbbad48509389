SELECT exhibition_id, exhibition_name,
       (SELECT count(*) FROM floors WHERE floor_id <= entry.floor_id) AS floor_id,
       (SELECT nullif(count(*), 0) FROM departments WHERE department_id <= entry.department_id)
           AS department_id,
       exhibition_start_date, description, public_id
FROM {{sound_entries}} AS entry
QUALIFY entry_no = min(entry_no) OVER (PARTITION BY exhibition_id)
    AND entry_no = min(entry_no) OVER (PARTITION BY public_id)
