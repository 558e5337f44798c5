SELECT *, CASE WHEN edit_id IS NULL THEN 'kept'
               WHEN article_id IN (SELECT article_id FROM articles) THEN 'updated'
               ELSE 'inserted' END AS origin
FROM edited_articles
