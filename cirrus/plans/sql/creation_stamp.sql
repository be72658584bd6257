-- Fetch time as UTC creation-time text with whole seconds.
SELECT DISTINCT ON (response_id)
       response_id, strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S') AS creation_time
FROM api_responses
