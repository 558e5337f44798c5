WITH heads AS (
    SELECT term, block_no, min(article_id) AS first_id, max(article_id) AS last_id, max(weight * page_rank) AS max_score
    FROM (SELECT *, (row_number() OVER (PARTITION BY term ORDER BY article_id) - 1) // 1000 AS block_no FROM postings)
    GROUP BY term, block_no),
asked AS (
    SELECT * FROM (SELECT query_text, len(terms) AS wanted, unnest(terms) AS term FROM listed_queries)
    JOIN heads USING (term)),
beside AS (
    SELECT own.query_text, own.wanted, own.term, own.block_no, max(other.max_score) AS best
    FROM asked AS own JOIN asked AS other
      ON own.query_text = other.query_text AND own.first_id <= other.last_id AND other.first_id <= own.last_id
    GROUP BY own.query_text, own.wanted, own.term, own.block_no, other.term),
ceilings AS (
    SELECT query_text, term, CASE WHEN count(*) = wanted THEN sum(best) END AS highest
    FROM beside
    GROUP BY query_text, wanted, term, block_no),
answers AS (
    SELECT query_text, list(article_id ORDER BY position) AS ids, max(score) FILTER (position = 10) AS tenth_score
    FROM query_hits
    GROUP BY query_text)
SELECT query_text, coalesce(ids, []) AS article_ids, tenth_score, count(term) AS blocks,
       count(term) FILTER (highest IS NULL OR highest < tenth_score * (1 - 1e-6)) AS skippable
FROM listed_queries LEFT JOIN answers USING (query_text) LEFT JOIN ceilings USING (query_text)
GROUP BY query_text, ids, tenth_score
