-- Daily means per city against the same calendar month of earlier years.
WITH timeline AS (
  SELECT id, dt, timezone, temp, received_at, obs_id FROM observation_history
  UNION ALL SELECT id, dt, timezone, main.temp, received_at, obs_id FROM observation_archive),
measured AS (
  SELECT DISTINCT ON (id, dt) * FROM timeline
  WHERE id IS NOT NULL AND dt IS NOT NULL AND timezone IS NOT NULL AND temp IS NOT NULL
  ORDER BY id, dt, received_at, obs_id),
days AS (
  SELECT id, DATE '1970-01-01' + CAST(floor((dt + timezone) / 86400) AS INTEGER) AS local_date,
         count(*) AS measurements, avg(temp - 273.15) AS mean_c
  FROM measured GROUP BY ALL)
SELECT d.id, d.local_date, d.measurements, d.mean_c, avg(e.mean_c) AS normal_c, count(e.id) AS normal_days,
       d.mean_c - avg(e.mean_c) AS anomaly_c
FROM days d LEFT JOIN days e ON e.id = d.id AND month(e.local_date) = month(d.local_date) AND year(e.local_date) < year(d.local_date)
GROUP BY d.id, d.local_date, d.measurements, d.mean_c
