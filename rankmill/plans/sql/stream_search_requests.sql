SELECT request_id, count(article_id)::INT AS hits,
       coalesce(list(article_id ORDER BY position) FILTER (article_id IS NOT NULL), []) AS article_ids,
       arg_min(score, position) AS top_score
FROM distinct_requests LEFT JOIN query_hits USING (query_text)
GROUP BY request_id
