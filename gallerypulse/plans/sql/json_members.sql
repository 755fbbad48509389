-- The last value of each top-level key of each distinct payload that is an object.
SELECT payload, member.key AS name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(member.type)
            WHEN regexp_full_match(member.value::VARCHAR, '-?[0-9]+') THEN 'integer'
            ELSE 'float' END AS kind,
       member.value ->> '$' AS content
FROM (SELECT * FROM {{json_documents}} WHERE is_object), json_each(text) AS member
QUALIFY row_number() OVER (PARTITION BY payload, member.key ORDER BY member.id DESC) = 1
