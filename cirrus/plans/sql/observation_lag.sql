-- Landing lag of archived observations per location.
WITH o AS (
  SELECT DISTINCT ON (obs_id) obs_id, location_id,
         (epoch_us(received_at) - dt * 1000000) / 1000000.0 AS lag
  FROM observation_archive WHERE dt IS NOT NULL)
SELECT location_id, count(*) AS observations, avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 3600) AS late_observations
FROM o GROUP BY location_id
