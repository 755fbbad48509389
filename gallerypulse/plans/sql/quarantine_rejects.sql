SELECT timezone('UTC', received_at)::DATE AS received_date, reject_reason, count(*) AS messages,
       count(DISTINCT kiosk_key) AS kiosks,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       min(message_id) AS first_message_id
FROM {{message_verdicts}}
WHERE reject_reason IS NOT NULL
GROUP BY ALL
