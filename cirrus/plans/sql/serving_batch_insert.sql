-- Readings backfilled from the archive into an empty keyed serving table; greatest obs_id wins.
SELECT DISTINCT ON (a.name, time_bucket(INTERVAL 1 SECOND, a.received_at))
       a.name AS city_name, time_bucket(INTERVAL 1 SECOND, a.received_at) AS creation_time,
       a.main.temp - 273.15::DOUBLE AS temperature, a.main.humidity AS humidity
FROM observation_archive a
WHERE a.name IS NOT NULL
ORDER BY a.name, time_bucket(INTERVAL 1 SECOND, a.received_at), a.obs_id DESC
