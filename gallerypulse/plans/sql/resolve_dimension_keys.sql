SELECT entry_no, exhibition_id,
       (SELECT min(floor_id) FROM floors WHERE floor_name = entry.floor_name) AS floor_id,
       (SELECT min(department_id) FROM departments WHERE department_name = entry.department_name)
           AS department_id
FROM exhibition_intake AS entry
