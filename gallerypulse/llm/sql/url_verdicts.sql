WITH parts AS (
  SELECT row_number() OVER () AS row_no, page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
), sites (verdict, site, prefix) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
         ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), ruled AS (
  SELECT page_id, host, path, site || prefix AS rule, verdict,
         list_filter(
           ['cheap-pills', 'free-bets', 'adserver', 'viagra', 'casino', 'poker', 'adult', 'spam', 'porn', 'xxx', 'ads'],
           lambda word: regexp_matches(host, '(^|\.)' || word || '([^a-z0-9]|$)')
         )[1] AS longest_word
  FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
  QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(site || prefix) DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(verdict, CASE WHEN longest_word IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       CASE WHEN rule IS NULL THEN longest_word END AS unwanted_word
FROM ruled
