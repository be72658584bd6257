-- Every serving-table row once.
SELECT DISTINCT city_name, creation_time, temperature, humidity FROM reading_store
