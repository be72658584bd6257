-- One request per distinct normalised query among enabled locations.
WITH n AS (
  SELECT location_id, lower(trim(regexp_replace(query_name, '\s+', ' ', 'g'))) AS query
  FROM locations WHERE enabled)
SELECT query, min(location_id) AS location_id, list(location_id ORDER BY location_id) AS location_ids,
       'https://api.weather.invalid/data/2.5/weather?q='
       || replace(replace(replace(url_encode(query), '%20', '+'), '~', '%7E'), '%2A', '*') AS url
FROM n GROUP BY query
