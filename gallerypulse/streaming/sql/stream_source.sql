SELECT message_id, kiosk_key, received_at, octet_length(payload) AS payload_bytes,
       sha256(payload) AS payload_sha256
FROM kiosk_messages
WHERE broker_error IS NULL
