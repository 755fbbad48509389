WITH delays AS (
    SELECT DISTINCT message_id, kiosk_key, received_at, reject_reason IS NULL AS is_valid,
           epoch_us(received_at) - epoch_us(time_at) AS delay,
           CASE WHEN delay < -300000000 THEN 'ahead'
                WHEN delay > 365 * 86400000000 THEN 'reset' END AS fault
    FROM {{message_verdicts}}
    WHERE broker_error IS NULL
), steps AS (
    SELECT *, lag(fault) OVER in_order = fault
              AND abs(delay - lag(delay) OVER in_order) <= 600000000 AS continues
    FROM delays
    WHERE kiosk_key IS NOT NULL AND (fault IS NOT NULL OR delay <= 300000000)
    WINDOW in_order AS (PARTITION BY kiosk_key ORDER BY received_at, message_id)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY kiosk_key ORDER BY received_at, message_id) AS spell
    FROM steps
    WHERE fault IS NOT NULL
)
SELECT kiosk_key, fault, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS messages, count(*) FILTER (is_valid) AS valid_messages,
       min(delay) AS correction_us
FROM numbered
GROUP BY kiosk_key, fault, spell
