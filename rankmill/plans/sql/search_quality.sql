WITH graded AS (
    SELECT regexp_replace(query_text, '^[\pZ\t-\r\x1c-\x1f\x{85}]+|[\pZ\t-\r\x1c-\x1f\x{85}]+$', '', 'g') AS query,
           article_id, grade, score, text_score
    FROM relevance_grades SEMI JOIN articles USING (article_id) LEFT JOIN query_matches USING (query_text, article_id)
    WHERE grade BETWEEN 0 AND 3 AND query != ''
    QUALIFY grade_id = max(grade_id) OVER (PARTITION BY query, article_id)),
places AS (
    SELECT *, 2 ** grade - 1 AS gain,
           row_number() OVER (PARTITION BY query ORDER BY printf('%.8e', score)::DOUBLE DESC, article_id) AS by_score,
           row_number() OVER (PARTITION BY query ORDER BY printf('%.8e', text_score)::DOUBLE DESC, article_id)
               AS by_text,
           row_number() OVER (PARTITION BY query ORDER BY grade DESC) AS by_grade
    FROM graded),
gains AS (
    SELECT query, count(*) AS graded, count(score) AS matched,
           sum(if(score IS NOT NULL AND by_score <= 10, gain / log2(by_score + 1), 0)) AS with_rank,
           sum(if(score IS NOT NULL AND by_text <= 10, gain / log2(by_text + 1), 0)) AS without_rank,
           nullif(sum(if(by_grade <= 10, gain / log2(by_grade + 1), 0)), 0) AS ideal
    FROM places
    GROUP BY query)
SELECT query AS query_text, graded, matched, with_rank / ideal AS ndcg, without_rank / ideal AS ndcg_text FROM gains
