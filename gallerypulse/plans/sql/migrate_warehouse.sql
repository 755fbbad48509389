WITH offered AS (
    SELECT fact, time_at, exhibition_id, kind_id, 1 AS origin,
           CASE WHEN time_at IS NULL THEN fact_id END AS untimed_id
    FROM {{stored_presses}}
    WHERE exhibition_id IN (SELECT exhibition_id FROM exhibitions)
      AND (time_at IS NULL OR time_at <= TIMESTAMPTZ '2025-05-04 17:05:00+00')
    UNION ALL SELECT *, 2, NULL FROM {{sound_batches}}
    UNION ALL SELECT *, 3, NULL FROM {{feed_presses}}
), stored AS (
    SELECT fact, time_at, exhibition_id, kind_id AS old_id, untimed_id, min(origin) AS origin
    FROM offered GROUP BY ALL
), renumbered AS (
    SELECT fact, kind_id AS old_id, kind_value,
           row_number() OVER (PARTITION BY fact ORDER BY kind_id) AS new_id
    FROM {{buttons}}
)
SELECT fact, exhibition_id, new_id AS kind_id, kind_value,
       count(*) FILTER (origin = 1) AS from_history, count(*) FILTER (origin = 2) AS from_staging,
       count(*) FILTER (origin = 3) AS from_feed
FROM stored JOIN renumbered USING (fact, old_id)
GROUP BY ALL
