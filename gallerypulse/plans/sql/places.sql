SELECT exhibition_id, public_id, exhibition_name, floor_name, department_name
FROM exhibitions LEFT JOIN floors USING (floor_id) LEFT JOIN departments USING (department_id)
