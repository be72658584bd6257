-- City temperatures on full hours, bridging gaps of up to six hours.
WITH timeline AS (
  SELECT id, dt, timezone, temp, received_at, obs_id FROM observation_history
  UNION ALL SELECT id, dt, timezone, main.temp, received_at, obs_id FROM observation_archive),
measured AS (
  SELECT DISTINCT ON (id, dt) id, dt, temp - 273.15 AS c FROM timeline
  WHERE id IS NOT NULL AND dt IS NOT NULL AND temp IS NOT NULL
  ORDER BY id, dt, received_at, obs_id),
pairs AS (SELECT *, lead(dt) OVER w AS next_dt, lead(c) OVER w AS next_c FROM measured WINDOW w AS (PARTITION BY id ORDER BY dt)),
hours AS (
  SELECT *, unnest(range((dt // 3600 + 1) * 3600, next_dt, 3600)) AS full_hour FROM pairs WHERE next_dt - dt <= 21600)
SELECT id, to_timestamp(dt) AS hour, c AS temperature_c, CAST(0 AS BIGINT) AS gap_seconds FROM measured WHERE dt % 3600 = 0
UNION ALL
SELECT id, to_timestamp(full_hour), c + (next_c - c) * (full_hour - dt) / (next_dt - dt), next_dt - dt FROM hours
