WITH again AS (
    SELECT *, coalesce(
        decode_error,
        CASE WHEN at_error != 'future' OR time_at > TIMESTAMPTZ '2025-05-11 17:05:00+00'
            THEN at_error
             WHEN wall_time NOT BETWEEN '08:45:00.000000' AND '18:15:00.000000'
                 THEN 'outside_hours' END,
        val_error,
        if(site_error = 'site_out_of_range' AND site BETWEEN 0 AND 99, NULL, site_error))
            AS new_reason
    FROM {{message_verdicts}}
    WHERE reject_reason IS NOT NULL
)
SELECT DISTINCT message_id, reject_reason AS old_reason, new_reason,
       if(new_reason IS NULL, time_at, NULL) AS time_at, if(new_reason IS NULL, site, NULL) AS site,
       if(new_reason IS NULL, val, NULL) AS val,
       if(new_reason IS NULL, request_type, NULL) AS request_type
FROM again
