-- Per city and second of fetching, the reading of the latest publishable response.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
b AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                     THEN body::JSON END AS j
      FROM r)
SELECT DISTINCT ON (city_name, creation_time)
       j->>'$.name' AS city_name,
       date_trunc('second', fetched_at) AS creation_time,
       (j->'$.main.temp')::DOUBLE - 273.15::DOUBLE AS temperature,
       (j->'$.main.humidity')::INTEGER AS humidity
FROM b
WHERE status = 200
  AND json_type(j, '$.name') = 'VARCHAR'
  AND json_type(j, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(j, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
ORDER BY city_name, creation_time, fetched_at DESC, response_id DESC
