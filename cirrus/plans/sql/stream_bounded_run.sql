-- Compact readings of publishable responses.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
b AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                     THEN body::JSON END AS j
      FROM r)
SELECT response_id,
       j->>'$.name' AS city_name,
       (j->'$.main.temp')::DOUBLE - 273.15::DOUBLE AS temperature,
       (j->'$.main.humidity')::INTEGER AS humidity,
       strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S') AS creation_time
FROM b
WHERE status = 200
  AND json_type(j, '$.name') = 'VARCHAR'
  AND json_type(j, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(j, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
