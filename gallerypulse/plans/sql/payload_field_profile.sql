SELECT name AS field_name, kind AS field_kind, count(DISTINCT message_id) AS messages,
       count(DISTINCT kiosk_key) AS kiosks, min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM kiosk_messages JOIN {{json_members}} USING (payload)
WHERE broker_error IS NULL
GROUP BY ALL
