WITH verdicts AS (
    SELECT DISTINCT kiosk_key, message_id, reject_reason FROM {{message_verdicts}}
    WHERE kiosk_key IS NOT NULL
), islands AS (
    SELECT *, count(reject_reason) OVER (PARTITION BY kiosk_key, reject_reason) AS with_reason,
           row_number() OVER (PARTITION BY kiosk_key ORDER BY message_id)
           - row_number() OVER (PARTITION BY kiosk_key, reject_reason IS NULL ORDER BY message_id)
               AS island
    FROM verdicts
), runs AS (
    SELECT *, count(reject_reason) OVER (PARTITION BY kiosk_key, island) AS run FROM islands
)
SELECT kiosk_key, count(*) AS messages, count(reject_reason) AS rejected,
       rejected / messages AS reject_rate,
       first(reject_reason ORDER BY with_reason DESC, reject_reason) AS top_reason,
       max(run) AS longest_run
FROM runs
GROUP BY kiosk_key
