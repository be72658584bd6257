-- Fields by path from status-200 bodies; absent or mistyped paths give null.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses WHERE status = 200),
b AS (SELECT response_id,
             CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                  THEN body::JSON END AS j
      FROM r)
SELECT response_id,
       CASE WHEN json_type(j, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j->'$.main.temp')::DOUBLE END AS temp,
       CASE WHEN json_type(j, '$.main.humidity') IN ('BIGINT', 'UBIGINT') THEN (j->'$.main.humidity')::INTEGER END AS humidity,
       CASE WHEN json_type(j, '$.wind.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j->'$.wind.speed')::DOUBLE END AS wind_speed,
       CASE WHEN json_type(j, '$.sys.country') = 'VARCHAR' THEN j->>'$.sys.country' END AS country
FROM b
