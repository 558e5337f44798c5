WITH lengths AS (SELECT article_id, len(tokens) / avg(len(tokens)) OVER () AS ratio FROM tokenized_articles),
scored AS (
    SELECT query_text, article_id, count(*)::INT AS matched_terms,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * ratio))) AS score
    FROM (SELECT query_text, unnest(terms) AS term FROM listed_queries)
    JOIN postings USING (term)
    JOIN lengths USING (article_id)
    GROUP BY query_text, article_id)
SELECT query_text,
       (row_number() OVER (PARTITION BY query_text ORDER BY printf('%.8e', score)::DOUBLE DESC, article_id))::INT
           AS position,
       article_id, matched_terms, score
FROM scored
QUALIFY position <= 10
