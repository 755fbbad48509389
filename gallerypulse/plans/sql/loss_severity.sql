SELECT batch_id, rows_in, count(*) FILTER (fact = 'rating') AS ratings_out,
       count(*) FILTER (fact = 'request') AS requests_out, rows_in - count(fact) AS rows_lost,
       CASE WHEN rows_lost * 2 > rows_in THEN 'CRITICAL' WHEN rows_lost * 5 > rows_in THEN 'ERROR'
            WHEN rows_lost > 0 THEN 'WARNING' ELSE 'INFO' END AS severity
FROM (SELECT batch_id, count(*) AS rows_in FROM button_presses GROUP BY batch_id)
LEFT JOIN {{transform_presses}} USING (batch_id)
GROUP BY batch_id, rows_in
