-- Every message with the kind and content of its four fields.
WITH fields AS (
    SELECT payload,
           max(kind) FILTER (name = 'at') AS at_kind, max(kind) FILTER (name = 'site') AS site_kind,
           max(kind) FILTER (name = 'val') AS val_kind,
           max(kind) FILTER (name = 'type') AS type_kind,
           max(content) FILTER (name = 'at' AND kind = 'string') AS at_text,
           max(content) FILTER (name = 'site') AS site_text,
           max(content) FILTER (name = 'val' AND kind = 'integer') AS val_text,
           max(content) FILTER (name = 'type' AND kind IN ('integer', 'float')) AS type_text
    FROM {{json_members}}
    GROUP BY payload
)
SELECT messages.*, is_object, fields.* EXCLUDE (payload),
       CASE WHEN messages.payload IS NULL THEN 'null_message'
            WHEN is_object IS NULL THEN 'undecodable'
            WHEN NOT is_object THEN 'not_object'
            WHEN at_kind IS NULL OR site_kind IS NULL OR val_kind IS NULL THEN 'missing_field'
       END AS decode_error
FROM kiosk_messages AS messages
LEFT JOIN {{json_documents}} USING (payload)
LEFT JOIN fields USING (payload)
WHERE broker_error IS NULL
