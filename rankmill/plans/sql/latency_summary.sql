WITH days AS (
    SELECT requested_at::DATE AS request_day, count(*) AS requests, list(latency_ms ORDER BY latency_ms) AS latencies
    FROM distinct_requests
    WHERE is_timed AND requested_at IS NOT NULL
    GROUP BY ALL)
SELECT request_day, requests, latencies[requests // 2 + 1] AS median_ms,
       latencies[round_even(0.95 * (requests - 1), 0)::BIGINT + 1] AS p95_ms, latencies[-1] AS max_ms,
       p95_ms <= 200 AS within_limit
FROM days
