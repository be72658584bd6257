-- Creation date of each weather message; null for impossible times.
WITH env AS (
  SELECT DISTINCT ON (topic, topic_partition, topic_offset) *
  FROM topic_messages WHERE topic = 'weather'),
txt AS (SELECT *, try(decode(msg_value)) AS value_text FROM env),
js AS (
  SELECT *, CASE WHEN value_text IS NOT NULL AND json_valid(value_text) AND json_type(value_text::JSON) = 'OBJECT'
                 THEN value_text::JSON END AS j
  FROM txt),
dec AS (
  SELECT *,
         CASE WHEN json_type(j, '$.CityName') = 'VARCHAR' THEN j->>'$.CityName'
              WHEN json_type(j, '$.cityName') = 'VARCHAR' THEN j->>'$.cityName' END AS city_name,
         CASE WHEN json_type(j, '$.Temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j->'$.Temperature')::DOUBLE
              WHEN json_type(j, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j->'$.temperature')::DOUBLE END AS temperature,
         CASE WHEN json_type(j, '$.Humidity') IN ('BIGINT', 'UBIGINT') THEN (j->'$.Humidity')::INTEGER
              WHEN json_type(j, '$.humidity') IN ('BIGINT', 'UBIGINT') THEN (j->'$.humidity')::INTEGER END AS humidity,
         coalesce(j->>'$.CreationTime', j->>'$.CreatedAt', j->>'$.CreatOnTime', j->>'$.creationTime') AS creation_time_text
  FROM js),
readings AS (
  SELECT *,
         CASE WHEN regexp_full_match(creation_time_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(creation_time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS creation_time
  FROM dec)
SELECT topic_partition, topic_offset, CAST(creation_time AS DATE) AS creation_date FROM readings
