WITH delays AS (
    SELECT DISTINCT kiosk_key, message_id, epoch_us(received_at) - epoch_us(time_at) AS delay
    FROM {{valid_events}}
    WHERE kiosk_key IS NOT NULL AND received_at IS NOT NULL
)
SELECT kiosk_key, count(*) AS messages, min(delay) AS min_delay_us,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_us,
       list(delay ORDER BY delay)[ceil(95 * count(*) / 100)::BIGINT] AS p95_delay_us,
       max(delay) AS max_delay_us, count(*) FILTER (delay < -300000000) AS ahead
FROM delays
GROUP BY kiosk_key
