WITH calls AS (SELECT * FROM exhibition_requests JOIN request_kinds USING (request_id))
SELECT urgent.exhibition_request_id, urgent.exhibition_id, urgent.time_at,
       earlier.exhibition_request_id AS assistance_id, earlier.time_at AS assistance_at,
       epoch_us(urgent.time_at) - epoch_us(earlier.time_at) AS gap_us
FROM (SELECT * FROM calls WHERE request_value = 1) AS urgent
LEFT JOIN (SELECT * FROM calls WHERE request_value = 0) AS earlier
  ON earlier.exhibition_id = urgent.exhibition_id AND earlier.time_at < urgent.time_at
QUALIFY row_number() OVER (PARTITION BY urgent.exhibition_request_id
                           ORDER BY earlier.time_at DESC, earlier.exhibition_request_id DESC) = 1
