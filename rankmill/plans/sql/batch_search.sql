SELECT query_text, coalesce(position, 0) AS position, article_id, score, title
FROM listed_queries LEFT JOIN query_hits USING (query_text) LEFT JOIN articles USING (article_id)
