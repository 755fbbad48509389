-- The instant and written time of day of each readable `at_text` in the including statement's
-- `timed`.
WITH parts AS (
    SELECT at_text, unnest(regexp_extract(
        at_text,
        '^(\d{4})(-\d\d-\d\d|\d{4}|-W\d\d(?:-[1-7])?|W\d\d[1-7]?)'
        || '(?:\D(\d\d(?::\d\d){0,2}|\d{4}|\d{6})(?:[.,](\d+))?'
        || '(?:Z|([+-])(\d\d(?::\d\d){0,2}|\d{4}|\d{6}))?)?$',
        ['year', 'in_year', 'clock', 'fraction', 'sign', 'zone']))
    FROM (SELECT DISTINCT at_text FROM timed)
), numbers AS (
    SELECT at_text, try_cast(year AS INT) AS y, replace(in_year, '-', '') AS d,
           rpad(replace(clock, ':', ''), 6, '0') AS c, rpad(replace(zone, ':', ''), 6, '0') AS z,
           rpad(fraction, 6, '0') AS micros, if(sign = '-', -1, 1) AS direction
    FROM parts
    WHERE year NOT IN ('', '0000') AND (fraction = '' OR length(replace(clock, ':', '')) = 6)
), dated AS (
    SELECT *, z[1:2]::INT * 3600 + z[3:4]::INT * 60 + z[5:6]::INT AS offset_seconds,
           c[1:2]::INT * 3600 + c[3:4]::INT * 60 + c[5:6]::INT AS clock_seconds,
           CASE WHEN d[1] = 'W'
                THEN date_trunc('week', make_date(y, 1, 4))::DATE
                     + 7 * (d[2:3]::INT - 1) + rpad(d, 4, '1')[4]::INT - 1
                ELSE try(make_date(y, d[1:2]::INT, d[3:4]::INT)) END AS calendar_day
    FROM numbers
)
SELECT at_text,
       timezone('UTC', calendar_day + to_seconds(clock_seconds - direction * offset_seconds)
                       + to_microseconds(micros::INT)) AS time_at,
       c[1:2] || ':' || c[3:4] || ':' || c[5:6] || '.' || micros AS wall_time
FROM dated
WHERE year(calendar_day) <= 9999 AND (d[1] != 'W' OR isoyear(calendar_day) = y)
  AND c[1:2] < '24' AND c[3:4] < '60' AND c[5:6] < '60'
  AND z[3:4] < '60' AND z[5:6] < '60' AND offset_seconds <= 18 * 3600
