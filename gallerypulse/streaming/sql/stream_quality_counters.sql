WITH outcomes AS (
    SELECT message_id, received_at, coalesce(reject_reason, 'valid') AS outcome
    FROM {{message_verdicts}}
    UNION ALL
    SELECT message_id, received_at, 'broker_error' FROM kiosk_messages
    WHERE broker_error IS NOT NULL
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start, outcome,
       count(*) AS messages, max(message_id) AS last_message_id
FROM outcomes
GROUP BY ALL
