-- One row per distinct payload: its text if it is exactly one JSON value, and whether that is an
-- object.
-- DuckDB's parser also takes trailing commas and other spellings of NaN, so those are ruled out by
-- pattern.
WITH texts AS (
    SELECT payload, try(decode(payload)) AS text,
           regexp_replace(text, '"(?:[^"\\]|\\.)*"', '"', 'g') AS outside_strings
    FROM (SELECT DISTINCT payload FROM kiosk_messages)
)
SELECT payload, text, regexp_matches(text, '^[ \t\r\n]*\{') AS is_object
FROM texts
WHERE json_valid(text)
  AND regexp_full_match(outside_strings,
      '(?:["\[\]{}:, \t\r\n0-9.eE+-]|true|false|null|NaN|Infinity)*')
  AND NOT regexp_matches(outside_strings, ',[ \t\r\n]*[\]}]|-NaN')
