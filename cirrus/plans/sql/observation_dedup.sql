-- First received archive row per (provider city id, measurement time).
SELECT DISTINCT ON (id, dt) id, dt, obs_id, location_id, received_at
FROM observation_archive
WHERE id IS NOT NULL AND dt IS NOT NULL
ORDER BY id, dt, received_at, obs_id
