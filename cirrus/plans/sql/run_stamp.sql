-- Day-first run stamp and report file name per attempt.
SELECT attempt_id,
       strftime(timezone('UTC', started_at), '%d%m%Y%H%M%S') AS run_stamp,
       'current_weather_data_' || strftime(timezone('UTC', started_at), '%d%m%Y%H%M%S') || '.csv' AS file_name
FROM poll_runs
