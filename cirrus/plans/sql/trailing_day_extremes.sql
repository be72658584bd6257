-- Least and greatest temperature of each city over the 24 hours up to each measurement.
WITH m AS (
  SELECT DISTINCT ON (id, dt) id, dt, main.temp - 273.15 AS temperature_c FROM observation_archive
  WHERE id IS NOT NULL AND dt IS NOT NULL AND main.temp IS NOT NULL
  ORDER BY id, dt, received_at, obs_id)
SELECT id, dt, temperature_c, min(temperature_c) OVER w AS min_24h_c, max(temperature_c) OVER w AS max_24h_c,
       count(*) OVER w AS measurements
FROM m WINDOW w AS (PARTITION BY id ORDER BY dt RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
