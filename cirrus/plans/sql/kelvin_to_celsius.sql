-- Archived Kelvin temperatures in Celsius, unrounded double arithmetic.
SELECT DISTINCT ON (obs_id)
       obs_id,
       a.main.temp - 273.15::DOUBLE AS temperature_c,
       a.main.feels_like - 273.15::DOUBLE AS feels_like_c,
       a.main.temp_min - 273.15::DOUBLE AS min_temp_c,
       a.main.temp_max - 273.15::DOUBLE AS max_temp_c
FROM observation_archive a
