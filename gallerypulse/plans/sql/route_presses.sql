WITH looked_up AS (
    SELECT *, coalesce(site IN (SELECT exhibition_id FROM exhibitions), false) AS has_exhibition,
           CASE WHEN val >= 0 THEN (SELECT min(rating_id) FROM rating_kinds
               WHERE rating_value = val)
                WHEN val = -1 THEN (SELECT min(request_id) FROM request_kinds
                    WHERE request_value = request_type)
           END AS button
    FROM button_presses
)
SELECT batch_id, at_text, site, val, request_type,
       CASE WHEN val IS NULL THEN 'no_button'
            WHEN NOT has_exhibition THEN 'unknown_site'
            WHEN val < -1 THEN 'unknown_button'
            WHEN button IS NULL THEN if(val >= 0, 'unknown_rating', 'unknown_request')
            ELSE if(val >= 0, 'rating', 'request') END AS route,
       if(has_exhibition, button, NULL) AS kind_id
FROM looked_up
