WITH docs AS (
  SELECT row_number() OVER () AS row_no, doc_id, coalesce(doc_id, 9223372036854775807) AS place,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), words AS (
  SELECT row_no, place, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM docs
), windows AS (
  SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
  FROM words
  WINDOW ahead AS (PARTITION BY row_no ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), starts AS (
  SELECT *, passage IS NOT NULL AND min(place) OVER (PARTITION BY passage) < place AS repeats
  FROM windows
), judged AS (
  SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY position ROWS 12 PRECEDING) AS removed
  FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id
