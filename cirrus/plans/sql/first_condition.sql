-- First weather condition of each observation, and the number of conditions.
SELECT DISTINCT ON (obs_id)
       obs_id,
       CASE WHEN len(a.weather) > 0 THEN a.weather[1].description END AS description,
       CASE WHEN len(a.weather) > 0 THEN a.weather[1].main END AS condition_main,
       CASE WHEN len(a.weather) > 0 THEN a.weather[1].id END AS condition_id,
       len(a.weather)::INTEGER AS conditions
FROM observation_archive a
