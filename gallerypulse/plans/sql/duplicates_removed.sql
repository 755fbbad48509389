SELECT batch_id, fact, count(*) AS rows_matched,
       count(DISTINCT (time_at, exhibition_id, kind_id)) AS rows_kept,
       rows_matched - rows_kept AS duplicates
FROM {{matched_archive}}
GROUP BY batch_id, fact
