WITH frequencies AS (
    SELECT query_text, term, count(article_id) AS holders
    FROM (SELECT query_text, unnest(terms) AS term FROM listed_queries) LEFT JOIN postings USING (term)
    GROUP BY ALL),
found AS (SELECT query_text, count(*) AS found FROM query_matches GROUP BY ALL)
SELECT query_text, count(term)::INT AS term_count, (count(*) FILTER (holders = 0))::INT AS unknown_terms,
       min(holders) AS rarest_df, coalesce(found, 0) AS matches,
       CASE WHEN term_count = 0 THEN 'no_terms'
            WHEN unknown_terms > 0 THEN 'unknown_term'
            WHEN found IS NULL THEN 'no_common_article'
            ELSE 'found' END AS outcome
FROM listed_queries LEFT JOIN frequencies USING (query_text) LEFT JOIN found USING (query_text)
GROUP BY query_text, found
