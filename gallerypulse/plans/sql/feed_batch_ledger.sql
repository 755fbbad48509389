WITH traced AS (
    SELECT (message_id - (message_id % 100 + 100) % 100) // 100 AS batch_id, reject_reason,
           if(kind_id IS NULL, NULL, (fact, time_at, exhibition_id, kind_id)) AS press,
           EXISTS (SELECT 1 FROM {{stored_presses}} AS s
                   WHERE s.fact = m.fact AND s.time_at = m.time_at
                     AND s.exhibition_id = m.exhibition_id AND s.kind_id = m.kind_id) AS is_stored
    FROM {{routed_messages}} AS m
), flagged AS (
    SELECT *, is_stored OR batch_id > min(batch_id) OVER (PARTITION BY press) AS is_known
    FROM traced
)
SELECT batch_id, count(*) AS messages, count(reject_reason) AS rejected,
       messages - rejected - count(press) AS unmatched,
       count(press) - count(DISTINCT press) AS duplicates,
       count(DISTINCT press) FILTER (is_known) AS already_stored,
       count(DISTINCT press) FILTER (NOT is_known) AS inserted,
       CASE WHEN messages = rejected THEN NULL
            WHEN 2 * (unmatched + duplicates) > messages - rejected THEN 'CRITICAL'
            WHEN 5 * (unmatched + duplicates) > messages - rejected THEN 'ERROR'
            WHEN unmatched + duplicates > 0 THEN 'WARNING' ELSE 'INFO' END AS severity
FROM flagged
GROUP BY batch_id
