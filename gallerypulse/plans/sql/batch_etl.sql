SELECT fact, timezone('UTC', time_at)::DATE AS event_date, exhibition_id,
       count(fact_id) AS stored_before,
       count(*) - count(fact_id) AS inserted, count(*) AS stored_after
FROM (FROM {{stored_presses}} UNION ALL BY NAME FROM {{new_feed_presses}})
GROUP BY ALL
