-- Every message with its press; `exhibition_id` and `kind_id` are null where a lookup fails.
SELECT message_id, kiosk_key, received_at, reject_reason, if(val = -1, 'request', 'rating') AS fact,
       time_at, exhibition_id,
       CASE WHEN exhibition_id IS NULL THEN NULL
            WHEN val = -1 THEN (SELECT min(request_id) FROM request_kinds
                WHERE request_value = request_type)
            ELSE (SELECT min(rating_id) FROM rating_kinds WHERE rating_value = val) END AS kind_id
FROM {{message_verdicts}} LEFT JOIN exhibitions ON exhibition_id = if(reject_reason IS NULL, site,
    NULL)
