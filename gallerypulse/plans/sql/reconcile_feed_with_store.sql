WITH store AS (
    SELECT DISTINCT fact, time_at, exhibition_id, kind_id, true AS in_store
    FROM {{stored_presses}} WHERE time_at IS NOT NULL
)
SELECT fact, exhibition_id, timezone('UTC', time_at)::DATE AS event_date,
       count(*) FILTER (in_feed AND in_store) AS in_both,
       count(*) FILTER (in_store IS NULL) AS feed_only,
       count(*) FILTER (in_feed IS NULL) AS store_only
FROM (SELECT *, true AS in_feed FROM {{feed_presses}})
FULL JOIN store USING (fact, time_at, exhibition_id, kind_id)
GROUP BY ALL
