SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS failed, count(*) FILTER (is_timed) AS timed,
       count(*) FILTER (is_timed AND latency_ms > 200) AS slow, max(latency_ms) FILTER (is_timed) AS max_ms,
       20 * slow > timed AS alert
FROM distinct_requests
WHERE requested_at IS NOT NULL
GROUP BY hour_start
