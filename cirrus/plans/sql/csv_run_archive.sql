-- Report rows of usable responses of scheduled attempts, each with its attempt's day-first run stamp.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
b AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                 THEN body::JSON END AS j
  FROM r),
g AS (
  SELECT *,
         coalesce(json_type(j, '$.name') = 'VARCHAR'
          AND json_type(j, '$.weather[0].description') = 'VARCHAR'
          AND json_type(j, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
          AND json_type(j, '$.main.feels_like') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
          AND json_type(j, '$.main.temp_min') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
          AND json_type(j, '$.main.temp_max') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
          AND json_type(j, '$.wind.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
          AND json_type(j, '$.main.pressure') IN ('BIGINT', 'UBIGINT')
          AND json_type(j, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
          AND json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT')
          AND json_type(j, '$.timezone') IN ('BIGINT', 'UBIGINT')
          AND json_type(j, '$.sys.sunrise') IN ('BIGINT', 'UBIGINT')
          AND json_type(j, '$.sys.sunset') IN ('BIGINT', 'UBIGINT'), false) AS complete
  FROM b),
gate AS (
  SELECT *,
         CASE WHEN status IS NULL THEN 'no_response'
              WHEN status <> 200 THEN 'http_status'
              WHEN j IS NULL THEN 'bad_body'
              WHEN NOT complete THEN 'missing_field' END AS reason
  FROM g)
SELECT strftime(timezone('UTC', p.started_at), '%d%m%Y%H%M%S') AS run_stamp,
       j->>'$.name' AS city,
       j->>'$.weather[0].description' AS description,
       (j->'$.main.temp')::DOUBLE - 273.15::DOUBLE AS temperature_c,
       (j->'$.main.feels_like')::DOUBLE - 273.15::DOUBLE AS feels_like_c,
       (j->'$.main.temp_min')::DOUBLE - 273.15::DOUBLE AS min_temp_c,
       (j->'$.main.temp_max')::DOUBLE - 273.15::DOUBLE AS max_temp_c,
       (j->'$.main.pressure')::INTEGER AS pressure,
       (j->'$.main.humidity')::INTEGER AS humidity,
       (j->'$.wind.speed')::DOUBLE AS wind_speed,
       make_timestamp(((j->'$.dt')::BIGINT + (j->'$.timezone')::BIGINT) * 1000000) AS time_of_record,
       make_timestamp(((j->'$.sys.sunrise')::BIGINT + (j->'$.timezone')::BIGINT) * 1000000) AS sunrise_local,
       make_timestamp(((j->'$.sys.sunset')::BIGINT + (j->'$.timezone')::BIGINT) * 1000000) AS sunset_local
FROM gate JOIN poll_runs p ON p.attempt_id = gate.attempt_id
WHERE gate.reason IS NULL
