-- Span of measurements per provider city and UTC offset.
WITH o AS (
  SELECT DISTINCT ON (obs_id) obs_id, id, timezone, dt
  FROM observation_archive WHERE id IS NOT NULL AND timezone IS NOT NULL AND dt IS NOT NULL)
SELECT id, timezone, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS observations
FROM o GROUP BY id, timezone
