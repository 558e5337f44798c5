SELECT article_id, count(*) AS impressions, count(*) FILTER (position = 1) AS first_places,
       count(DISTINCT client_id) AS clients, avg(position) AS mean_position
FROM distinct_requests JOIN query_hits USING (query_text)
WHERE status_code = 200
GROUP BY article_id
