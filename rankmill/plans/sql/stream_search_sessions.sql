WITH marked AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY client_id ORDER BY requested_at) + INTERVAL 30 MINUTES
               AS opens
    FROM distinct_requests
    WHERE client_id IS NOT NULL AND requested_at IS NOT NULL)
SELECT client_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests,
       count(DISTINCT nullif(query_key, '')) AS searches
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY requested_at) AS session_no FROM marked)
GROUP BY client_id, session_no
