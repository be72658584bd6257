-- Request URL per location: the query name form-encoded (space as '+', '*' kept, '~' encoded).
SELECT location_id,
       'https://api.weather.invalid/data/2.5/weather?q='
       || replace(replace(replace(url_encode(query_name), '%20', '+'), '~', '%7E'), '%2A', '*') AS url
FROM locations
