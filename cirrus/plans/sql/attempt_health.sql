-- Responses, usable, rejected and slowest fetch per scheduled attempt.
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
SELECT p.attempt_id, p.job, p.state,
       count(gate.response_id) AS responses,
       count(gate.response_id) FILTER (WHERE gate.reason IS NULL) AS usable,
       count(gate.response_id) FILTER (WHERE gate.reason IS NOT NULL) AS rejected,
       max(gate.latency_ms) AS max_latency_ms
FROM poll_runs p LEFT JOIN gate ON gate.attempt_id = p.attempt_id
GROUP BY p.attempt_id, p.job, p.state
