SELECT DISTINCT fact, time_at, exhibition_id, kind_id FROM {{routed_messages}}
WHERE kind_id IS NOT NULL
