-- Each stored reading with the last measurement of its city at or before its creation time.
WITH m AS (
  SELECT DISTINCT ON (name, dt) name, dt, obs_id, main.temp AS temp FROM observation_archive
  WHERE name IS NOT NULL AND dt IS NOT NULL
  ORDER BY name, dt, received_at, obs_id)
SELECT r.city_name, r.creation_time, m.obs_id, m.dt,
       (epoch_us(r.creation_time) - m.dt * 1000000) / 1000000.0 AS age_seconds,
       r.temperature - (m.temp - 273.15) AS temperature_gap
FROM reading_store r ASOF LEFT JOIN m ON r.city_name = m.name AND epoch_us(r.creation_time) // 1000000 >= m.dt
