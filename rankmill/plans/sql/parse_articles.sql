SELECT article_id, line_id, title, body, links FROM articles
