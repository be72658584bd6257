-- The labelled report read back: report columns of each distinct obs_id.
SELECT city, description, temperature_c, feels_like_c, min_temp_c, max_temp_c, pressure, humidity,
       wind_speed, time_of_record, sunrise_local, sunset_local
FROM (
SELECT DISTINCT ON (obs_id)
       obs_id,
       a.name AS city,
       CASE WHEN len(a.weather) > 0 THEN a.weather[1].description END AS description,
       a.main.temp - 273.15::DOUBLE AS temperature_c,
       a.main.feels_like - 273.15::DOUBLE AS feels_like_c,
       a.main.temp_min - 273.15::DOUBLE AS min_temp_c,
       a.main.temp_max - 273.15::DOUBLE AS max_temp_c,
       a.main.pressure AS pressure,
       a.main.humidity AS humidity,
       a.wind.speed AS wind_speed,
       make_timestamp((a.dt + a.timezone) * 1000000) AS time_of_record,
       make_timestamp((a.sys.sunrise + a.timezone) * 1000000) AS sunrise_local,
       make_timestamp((a.sys.sunset + a.timezone) * 1000000) AS sunset_local
FROM observation_archive a
) r
