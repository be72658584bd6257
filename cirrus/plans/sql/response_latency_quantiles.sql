-- Exact median and 95th percentile latency per job: the value at rank ceil(q * n).
WITH r AS (SELECT DISTINCT ON (response_id) response_id, attempt_id, latency_ms FROM api_responses),
j AS (SELECT coalesce(p.job, 'ad_hoc') AS job, r.latency_ms
      FROM r LEFT JOIN poll_runs p ON p.attempt_id = r.attempt_id),
k AS (SELECT job, latency_ms,
             row_number() OVER (PARTITION BY job ORDER BY latency_ms) AS rn,
             count(*) OVER (PARTITION BY job) AS n
      FROM j)
SELECT job, max(n) AS responses,
       max(latency_ms) FILTER (WHERE rn = ceil(0.5 * n)) AS p50,
       max(latency_ms) FILTER (WHERE rn = ceil(0.95 * n)) AS p95
FROM k GROUP BY job
