WITH stored AS (
    SELECT fact, time_at, exhibition_id, kind_id, min(fact_id) AS stored_id FROM {{stored_presses}}
    GROUP BY ALL
), traced AS (
    SELECT *, min(message_id) OVER (PARTITION BY fact, time_at, exhibition_id, kind_id) AS first_id
    FROM {{routed_messages}} LEFT JOIN stored USING (fact, time_at, exhibition_id, kind_id)
)
SELECT message_id,
       CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
            WHEN exhibition_id IS NULL THEN 'unknown_site'
            WHEN kind_id IS NULL THEN 'unknown_button'
            WHEN stored_id IS NOT NULL THEN 'already_stored'
            WHEN first_id < message_id THEN 'duplicate' ELSE 'inserted' END AS outcome,
       reject_reason, stored_id, if(outcome IN ('duplicate', 'inserted'), first_id, NULL)
           AS first_message_id
FROM traced
UNION
SELECT message_id, 'broker_error', NULL, NULL, NULL FROM kiosk_messages
WHERE broker_error IS NOT NULL
