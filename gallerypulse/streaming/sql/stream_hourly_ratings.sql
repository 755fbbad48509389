SELECT site, timezone('UTC', date_trunc('hour', timezone('UTC', time_at))) AS hour_start,
       count(*) AS ratings, avg(val) AS mean_score, count(*) FILTER (val <= 1) AS low_ratings
FROM {{stream_dedup}}
WHERE val >= 0
GROUP BY ALL
