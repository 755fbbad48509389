-- The submitted exhibitions that break no constraint on their own, cut to the declared lengths.
SELECT entry_no, entry.exhibition_id, left(exhibition_name, 50) AS exhibition_name, floor_id,
       department_id,
       exhibition_start_date, description, left(public_id, 10) AS public_id
FROM exhibition_intake AS entry JOIN {{resolve_dimension_keys}} USING (entry_no)
WHERE entry.exhibition_id IS NOT NULL AND floor_id IS NOT NULL
    AND exhibition_start_date <= DATE '2025-05-04'
  AND length(rtrim(exhibition_name, ' ')) BETWEEN 1 AND 50
      AND length(rtrim(public_id, ' ')) BETWEEN 1 AND 10
  AND (description IS NULL OR rtrim(description, ' ') != '')
