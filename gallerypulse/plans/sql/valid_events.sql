SELECT message_id, kiosk_key, received_at, at_text, time_at, site, val, request_type
FROM {{message_verdicts}}
WHERE reject_reason IS NULL
