-- Compact reading of each observation; creation time is the landing time in UTC, whole seconds.
SELECT DISTINCT ON (obs_id)
       obs_id,
       a.name AS city_name,
       a.main.temp - 273.15::DOUBLE AS temperature,
       a.main.humidity AS humidity,
       strftime(timezone('UTC', a.received_at), '%Y-%m-%d %H:%M:%S') AS creation_time
FROM observation_archive a
