-- Changes of UTC offset in each city's measurements, in order of measurement.
WITH rows AS (
  SELECT id, dt, timezone, received_at, obs_id FROM observation_history
  UNION ALL SELECT id, dt, timezone, received_at, obs_id FROM observation_archive),
m AS (
  SELECT DISTINCT ON (id, dt) id, dt, timezone FROM rows
  WHERE id IS NOT NULL AND dt IS NOT NULL AND timezone IS NOT NULL
  ORDER BY id, dt, received_at, obs_id),
o AS (
  SELECT *, lag(dt) OVER w AS previous_dt, lag(timezone) OVER w AS previous_timezone
  FROM m WINDOW w AS (PARTITION BY id ORDER BY dt))
SELECT * FROM o WHERE timezone <> previous_timezone
