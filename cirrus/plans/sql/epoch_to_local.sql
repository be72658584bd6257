-- Epoch seconds plus the UTC offset, as zone-less local date-times.
SELECT DISTINCT ON (obs_id)
       obs_id,
       make_timestamp((a.dt + a.timezone) * 1000000) AS time_of_record,
       make_timestamp((a.sys.sunrise + a.timezone) * 1000000) AS sunrise_local,
       make_timestamp((a.sys.sunset + a.timezone) * 1000000) AS sunset_local
FROM observation_archive a
