WITH new_links AS (
    SELECT * FROM (SELECT article_id AS source_id, unnest(links) AS target_id FROM edited_articles)
    WHERE source_id != target_id AND target_id IN (SELECT article_id FROM edited_articles)),
changes AS (
    SELECT *, 'added' AS change_type FROM (SELECT * FROM new_links EXCEPT SELECT * FROM graph_links)
    UNION ALL
    SELECT *, 'removed' FROM (SELECT * FROM graph_links EXCEPT SELECT * FROM new_links))
SELECT *, CASE WHEN source_id IN (SELECT article_id FROM winning_edits) THEN 'source_edited'
               WHEN change_type = 'added' THEN 'target_inserted'
               ELSE 'target_deleted' END AS cause
FROM changes
