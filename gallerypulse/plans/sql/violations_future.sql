WITH ahead AS (
    SELECT 'exhibition_intake' AS table_name, entry_no AS source_id,
           timezone('UTC', exhibition_start_date::TIMESTAMP) AS value_at
    FROM exhibition_intake
    WHERE exhibition_start_date > DATE '2025-05-04'
    UNION ALL
    SELECT fact || '_staging', batch_id, time_at
    FROM {{staged_presses}}
    WHERE time_at > TIMESTAMPTZ '2025-05-04 17:05:00+00'
)
SELECT *, (epoch_us(value_at) - epoch_us(TIMESTAMPTZ '2025-05-04 17:00:00+00')) // 1000000
          AS seconds_ahead
FROM ahead
