SELECT (SELECT count(*) FROM article_lines) AS total_lines,
       (SELECT count(*) FROM article_lines ANTI JOIN valid_lines USING (line_id)) AS rejected_lines,
       (SELECT count(*) FROM valid_lines) - count(*) AS superseded_lines,
       count(*) AS articles,
       count(*) FILTER (title = '') AS empty_titles,
       count(*) FILTER (body = '') AS empty_texts,
       coalesce(sum(len(entries) - len(links)), 0)::BIGINT AS non_integer_links,
       coalesce(sum(len(links) - len(list_distinct(links))), 0)::BIGINT AS repeated_links,
       (SELECT count(*) FROM wanted_links WHERE source_id = target_id) AS self_links,
       (SELECT count(*) FROM wanted_links ANTI JOIN articles ON target_id = article_id) AS broken_links,
       (SELECT count(*) FROM graph_links) AS kept_links,
       count(*) FILTER (NOT has_rank) AS unranked_articles,
       (SELECT count(*) FROM stored_ranks ANTI JOIN articles USING (article_id)) AS stale_ranks
FROM ranked_articles
