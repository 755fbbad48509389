SELECT entry_no, column_name, length(rtrim(text, ' '))::INT AS char_count,
       CASE column_name WHEN 'exhibition_name' THEN 50 WHEN 'department_name'
           THEN 30 ELSE 10 END AS max_length
FROM exhibition_intake
UNPIVOT (text FOR column_name IN (exhibition_name, floor_name, department_name, public_id))
WHERE char_count > max_length
