WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, requested_at) - to_minutes(earlier) AS window_start, query_key,
           count(*) AS requests
    FROM distinct_requests, unnest([0, 15, 30, 45]) AS offsets (earlier)
    WHERE requested_at IS NOT NULL AND query_key != ''
    GROUP BY ALL)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY requests DESC, query_key))::INT AS position,
       query_key, requests
FROM counts
QUALIFY position <= 5
