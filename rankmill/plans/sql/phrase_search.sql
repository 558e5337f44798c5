WITH words AS (
    SELECT article_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM tokenized_articles),
query_words AS (
    SELECT query_text, len(tokens) AS wanted, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS step
    FROM listed_queries),
starts AS (
    SELECT query_text, article_id FROM words JOIN query_words USING (word)
    GROUP BY query_text, wanted, article_id, place - step
    HAVING count(*) = wanted)
SELECT query_text,
       (row_number() OVER (PARTITION BY query_text ORDER BY printf('%.8e', score)::DOUBLE DESC, article_id))::INT
           AS position,
       article_id, count(*) AS occurrences, score
FROM starts JOIN query_matches USING (query_text, article_id)
GROUP BY query_text, article_id, score
QUALIFY position <= 10
