SELECT term, block_no, min(article_id) AS first_id, max(article_id) AS last_id,
       list(article_id ORDER BY article_id) AS article_ids, list(tf ORDER BY article_id) AS tfs,
       max(weight * page_rank) AS max_score
FROM (SELECT *, ((row_number() OVER (PARTITION BY term ORDER BY article_id) - 1) // 1000)::INT AS block_no
      FROM postings)
GROUP BY term, block_no
