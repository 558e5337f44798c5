WITH loaded_matches AS (
    SELECT query_text, article_id, printf('%.12e', page_rank)::DOUBLE * sum(printf('%.9e', weight)::DOUBLE) AS score
    FROM (SELECT query_text, len(terms) AS wanted, unnest(terms) AS term FROM listed_queries) JOIN postings USING (term)
    GROUP BY query_text, wanted, article_id, page_rank
    HAVING count(*) = wanted),
loaded_hits AS (
    SELECT *, (row_number() OVER (
               PARTITION BY query_text ORDER BY printf('%.8e', score)::DOUBLE DESC, article_id))::INT AS position
    FROM loaded_matches
    QUALIFY position <= 10)
SELECT query_text, coalesce(position, 0) AS position, article_id, score, title
FROM listed_queries LEFT JOIN loaded_hits USING (query_text) LEFT JOIN articles USING (article_id)
