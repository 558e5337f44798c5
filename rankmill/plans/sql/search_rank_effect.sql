WITH places AS (
    SELECT *,
           row_number() OVER (PARTITION BY query_text ORDER BY printf('%.8e', score)::DOUBLE DESC, article_id)
               AS by_score,
           row_number() OVER (PARTITION BY query_text ORDER BY printf('%.8e', text_score)::DOUBLE DESC, article_id)
               AS by_text
    FROM query_matches SEMI JOIN listed_queries USING (query_text))
SELECT query_text, article_id, score, text_score,
       if(by_score <= 10, by_score, NULL)::INT AS ranked_position,
       if(by_text <= 10, by_text, NULL)::INT AS text_position
FROM places
WHERE least(by_score, by_text) <= 10
