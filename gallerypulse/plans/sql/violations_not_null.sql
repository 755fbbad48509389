WITH flagged AS (
    SELECT 'exhibition_intake' AS table_name, entry_no AS source_id,
           unnest([if(exhibition_id IS NULL, 'exhibition_id', NULL),
                   if(exhibition_name IS NULL, 'exhibition_name', NULL),
                   if(floor_name IS NULL, 'floor_name', NULL),
                   if(exhibition_start_date IS NULL, 'exhibition_start_date', NULL),
                   if(public_id IS NULL, 'public_id', NULL)]) AS column_name
    FROM exhibition_intake
    UNION ALL
    SELECT fact || '_staging', batch_id,
           unnest([if(exhibition_id IS NULL, 'exhibition_id', NULL),
               if(kind_id IS NULL, fact || '_id', NULL)])
    FROM {{staged_presses}}
)
SELECT *, count(*) AS n_rows FROM flagged WHERE column_name IS NOT NULL GROUP BY ALL
