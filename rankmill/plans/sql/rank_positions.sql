SELECT article_id, page_rank,
       1 + (SELECT count(*) FROM stored_ranks AS other WHERE other.page_rank > own.page_rank * (1 + 1e-6)) AS position,
       row_number() OVER by_rank AS ordinal,
       sum(page_rank) OVER by_rank / sum(page_rank) OVER () AS cumulative_share
FROM stored_ranks AS own
WINDOW by_rank AS (ORDER BY page_rank DESC, article_id)
