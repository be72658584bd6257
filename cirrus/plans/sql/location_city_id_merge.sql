-- Unknown provider city ids filled with the id most often returned for the location.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses WHERE status = 200),
b AS (SELECT location_id,
             CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                  THEN body::JSON END AS j
      FROM r),
ids AS (SELECT location_id, (j->'$.id')::BIGINT AS id, count(*) AS n
        FROM b WHERE json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
        GROUP BY ALL),
best AS (SELECT DISTINCT ON (location_id) location_id, id FROM ids ORDER BY location_id, n DESC, id)
SELECT l.location_id, l.query_name, l.country_code, l.lat, l.lon,
       coalesce(l.city_id, best.id) AS city_id, l.enabled, l.added_at
FROM locations l LEFT JOIN best ON best.location_id = l.location_id
