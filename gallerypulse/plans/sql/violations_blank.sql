SELECT entry_no, column_name, length(text)::INT AS char_count
FROM exhibition_intake
UNPIVOT (text FOR column_name IN (exhibition_name, floor_name, department_name, description,
    public_id))
WHERE regexp_full_match(text, ' *')
