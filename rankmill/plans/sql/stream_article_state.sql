SELECT article_id, edit_id, edited_at, is_deleted, if(is_deleted, NULL, title) AS title,
       if(is_deleted, NULL, links) AS links, edits
FROM winning_edits JOIN (SELECT article_id, count(*) AS edits FROM usable_edits GROUP BY ALL) USING (article_id)
