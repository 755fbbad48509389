SELECT time_at, site, val, request_type, count(*) AS deliveries,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT payload) AS spellings, min(message_id) AS first_message_id,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM {{message_verdicts}}
WHERE reject_reason IS NULL
GROUP BY ALL
HAVING count(*) > 1
