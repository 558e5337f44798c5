SELECT term, article_id, tf, df, weight, page_rank FROM postings
