-- Row with the latest creation time per city in the serving table.
SELECT DISTINCT ON (city_name) city_name, creation_time, temperature, humidity
FROM reading_store ORDER BY city_name, creation_time DESC
