SELECT target_id AS missing_id, count(*) AS referrers, sum(page_rank) AS referrer_rank,
       first(source_id ORDER BY page_rank DESC, source_id) AS top_referrer_id
FROM wanted_links JOIN ranked_articles ON source_id = article_id
WHERE target_id NOT IN (SELECT article_id FROM articles)
GROUP BY target_id
