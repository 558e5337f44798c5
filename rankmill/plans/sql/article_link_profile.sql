WITH mutual_links AS (SELECT * FROM graph_links INTERSECT SELECT target_id, source_id FROM graph_links)
SELECT article_id, title, indeg, outdeg, (SELECT count(*) FROM mutual_links WHERE source_id = article_id) AS mutual,
       CASE WHEN indeg + outdeg = 0 THEN 'isolated'
            WHEN indeg = 0 THEN 'orphan'
            WHEN outdeg = 0 THEN 'dead_end'
            ELSE 'linked' END AS kind
FROM graph_nodes
