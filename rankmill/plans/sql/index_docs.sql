SELECT article_id, page_rank, has_rank, title, len(tokens) AS token_count, len(list_distinct(tokens)) AS term_count
FROM tokenized_articles
