-- Weather messages that cannot become valid readings, with the first reason.
WITH env AS (
  SELECT DISTINCT ON (topic, topic_partition, topic_offset) *
  FROM topic_messages WHERE topic = 'weather'),
txt AS (SELECT *, try(decode(msg_value)) AS value_text FROM env),
js AS (
  SELECT *, CASE WHEN value_text IS NOT NULL AND json_valid(value_text) AND json_type(value_text::JSON) = 'OBJECT'
                 THEN value_text::JSON END AS j
  FROM txt),
f AS (
  SELECT *,
    coalesce(nullif(json_type(j, '$.CityName'), 'NULL'), nullif(json_type(j, '$.cityName'), 'NULL')) AS city_t,
    coalesce(nullif(json_type(j, '$.Temperature'), 'NULL'), nullif(json_type(j, '$.temperature'), 'NULL')) AS temp_t,
    coalesce(nullif(json_type(j, '$.Humidity'), 'NULL'), nullif(json_type(j, '$.humidity'), 'NULL')) AS hum_t,
    coalesce(nullif(json_type(j, '$.CreationTime'), 'NULL'), nullif(json_type(j, '$.CreatedAt'), 'NULL'),
             nullif(json_type(j, '$.CreatOnTime'), 'NULL'), nullif(json_type(j, '$.creationTime'), 'NULL')) AS time_t,
    CASE WHEN json_type(j, '$.CityName') = 'VARCHAR' OR json_type(j, '$.cityName') = 'VARCHAR' THEN 1 END AS city_ok,
    CASE WHEN json_type(j, '$.Temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           OR json_type(j, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 1 END AS temp_ok,
    CASE WHEN json_type(j, '$.Humidity') IN ('BIGINT', 'UBIGINT')
           OR json_type(j, '$.humidity') IN ('BIGINT', 'UBIGINT') THEN 1 END AS hum_ok,
    coalesce(j->>'$.CreationTime', j->>'$.CreatedAt', j->>'$.CreatOnTime', j->>'$.creationTime') AS time_text
  FROM js),
q AS (
  SELECT topic_partition, topic_offset, value_text,
    CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'empty'
         WHEN j IS NULL THEN 'bad_json'
         WHEN city_t IS NULL OR temp_t IS NULL OR hum_t IS NULL OR time_t IS NULL THEN 'missing_field'
         WHEN city_ok IS NULL OR temp_ok IS NULL OR hum_ok IS NULL OR time_t <> 'VARCHAR' THEN 'bad_type'
         WHEN NOT regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
           OR try_strptime(replace(time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
    END AS reason
  FROM f)
SELECT topic_partition, topic_offset, reason, value_text FROM q WHERE reason IS NOT NULL
