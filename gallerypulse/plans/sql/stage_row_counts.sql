WITH presses AS (
    SELECT *, val IS NOT NULL AND site IN (SELECT exhibition_id FROM exhibitions) AS placed
    FROM button_presses
)
SELECT batch_id, count(*) AS rows_in, count(val) AS with_val,
       count(*) FILTER (placed) AS with_exhibition,
       count(*) FILTER (placed AND val >= 0) AS ratings_in,
       count(*) FILTER (placed AND val >= 0 AND val IN (SELECT rating_value FROM rating_kinds))
           AS ratings_matched,
       count(*) FILTER (placed AND val = -1) AS requests_in,
       count(*) FILTER (placed AND val = -1
                        AND request_type IN (SELECT request_value FROM request_kinds))
                            AS requests_matched
FROM presses
GROUP BY batch_id
