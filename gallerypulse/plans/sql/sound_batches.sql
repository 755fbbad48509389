-- The distinct presses of the staged batches in which every row could be stored.
SELECT DISTINCT fact, time_at, exhibition_id, kind_id
FROM {{checked_staging}}
QUALIFY bool_and(is_sound) OVER (PARTITION BY batch_id)
