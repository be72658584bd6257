-- Paths and JSON types in response bodies (keys without quotes, dots or brackets in them).
WITH bodies AS (
  SELECT DISTINCT response_id, fetched_at, body FROM api_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
fields AS (
  SELECT DISTINCT response_id, fetched_at,
         replace(regexp_replace(t.fullkey, '\[[0-9]+\]', '[]', 'g')[3:], '"', '') AS path,
         CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                     WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM bodies, json_tree(body::JSON) t WHERE t.fullkey <> '$')
SELECT path, json_type, count(*) AS responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields GROUP BY path, json_type
