WITH presses AS (
    SELECT fact || '_staging' AS table_name, fact, exhibition_id, kind_id FROM {{staged_presses}}
    UNION ALL SELECT 'exhibition_' || fact || 's', fact, exhibition_id, kind_id
    FROM {{stored_presses}}
), unmatched AS (
    SELECT table_name, 'exhibition_id' AS column_name, exhibition_id AS missing_id
    FROM presses ANTI JOIN exhibitions USING (exhibition_id)
    UNION ALL SELECT table_name, fact || '_id', kind_id FROM presses
    ANTI JOIN {{buttons}} USING (fact, kind_id)
    UNION ALL SELECT 'exhibitions', 'floor_id', floor_id FROM exhibitions
    ANTI JOIN floors USING (floor_id)
    UNION ALL SELECT 'exhibitions', 'department_id', department_id
    FROM exhibitions ANTI JOIN departments USING (department_id)
)
SELECT *, count(*) AS n_rows FROM unmatched WHERE missing_id IS NOT NULL GROUP BY ALL
