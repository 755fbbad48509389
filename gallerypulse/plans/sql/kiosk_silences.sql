WITH gaps AS (
    SELECT kiosk_key, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY kiosk_key ORDER BY received_at) AS silent_to,
           epoch_us(coalesce(silent_to,
               TIMESTAMPTZ '2025-05-04 17:00:00+00')) - epoch_us(received_at) AS micros
    FROM kiosk_messages
    WHERE broker_error IS NULL AND kiosk_key IS NOT NULL AND received_at IS NOT NULL
)
SELECT kiosk_key, silent_from, silent_to, micros // 1000000 AS silent_seconds
FROM gaps
WHERE micros > 48 * 3600 * 1000000::BIGINT
