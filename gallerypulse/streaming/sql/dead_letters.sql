-- The offending value may be spelled in any way, so it is left out here.
WITH letters AS (
    SELECT message_id, kiosk_key, received_at, payload, broker_error, reject_reason AS reason
    FROM {{message_verdicts}} WHERE reject_reason IS NOT NULL
    UNION ALL
    SELECT message_id, kiosk_key, received_at, payload, broker_error, 'broker_error'
    FROM kiosk_messages WHERE broker_error IS NOT NULL
)
SELECT message_id, kiosk_key, received_at, broker_error, reason,
       CASE WHEN reason IN ('bad_timestamp', 'future', 'outside_hours') THEN 'at'
            WHEN reason = 'bad_val' THEN 'val'
            WHEN reason = 'bad_type' THEN 'type'
            WHEN reason LIKE 'site%' THEN 'site' END AS bad_field,
       sha256(payload) AS payload_sha256
FROM letters
