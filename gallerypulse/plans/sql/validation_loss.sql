SELECT (message_id - (message_id % 100 + 100) % 100) // 100 AS batch_id, count(*) AS messages,
       count(*) - count(reject_reason) AS accepted, count(reject_reason) AS rejected,
       count(*) = count(reject_reason) AS nothing_valid
FROM {{message_verdicts}}
GROUP BY batch_id
