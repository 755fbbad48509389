-- Every message with the first fault of each field, and the first of all.
WITH timed AS MATERIALIZED {{message_fields}}
SELECT timed.*, time_at, wall_time,
       try_cast(site_text AS BIGINT) AS site, try_cast(val_text AS INT) AS val,
       CASE WHEN val = -1 AND try_cast(type_text AS DOUBLE) IN (0, 1)
            THEN type_text::DOUBLE::INT END AS request_type,
       CASE WHEN at_kind IS NULL THEN 'missing_field'
            WHEN time_at IS NULL THEN 'bad_timestamp'
            WHEN time_at > TIMESTAMPTZ '2025-05-04 17:05:00+00' THEN 'future'
            WHEN wall_time NOT BETWEEN '08:45:00.000000' AND '18:15:00.000000' THEN 'outside_hours'
       END AS at_error,
       CASE WHEN val_kind IS NULL THEN 'missing_field'
            WHEN val IS NULL OR val NOT BETWEEN -1 AND 4 THEN 'bad_val'
            WHEN val = -1 AND request_type IS NULL THEN 'bad_type'
       END AS val_error,
       CASE WHEN site_kind IS NULL THEN 'missing_field'
            WHEN site_kind = 'boolean' THEN 'site_bool'
            WHEN site_kind = 'string' AND NOT regexp_full_match(site_text, '[0-9]+')
                THEN 'site_not_numeric'
            WHEN site_kind NOT IN ('string', 'integer') THEN 'site_bad_type'
            WHEN site IS NULL OR site NOT BETWEEN 0 AND 5 THEN 'site_out_of_range'
       END AS site_error,
       coalesce(decode_error, at_error, val_error, site_error) AS reject_reason
FROM timed LEFT JOIN {{iso_times}} USING (at_text)
