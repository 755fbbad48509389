WITH latest AS (
    SELECT kiosk_key, max(message_id) AS last_message_id,
           last(reject_reason ORDER BY message_id) AS last_reject_reason,
           max(received_at) AS last_heard_at,
           last({'time_at': time_at, 'site': site, 'val': val} ORDER BY time_at, message_id)
               FILTER (reject_reason IS NULL) AS press
    FROM {{message_verdicts}}
    WHERE kiosk_key IS NOT NULL
    GROUP BY kiosk_key
)
SELECT * EXCLUDE (press), press.time_at AS last_press_at, press.site AS last_site,
       press.val AS last_val
FROM latest
