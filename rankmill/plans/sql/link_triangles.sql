WITH pairs AS (SELECT * FROM graph_links UNION SELECT target_id, source_id FROM graph_links),
corners AS (
    SELECT unnest([one.source_id, one.target_id, two.target_id]) AS corner_id
    FROM pairs AS one
    JOIN pairs AS two ON two.source_id = one.target_id
    JOIN pairs AS three ON three.source_id = one.source_id AND three.target_id = two.target_id
    WHERE one.source_id < one.target_id AND two.source_id < two.target_id),
counts AS (
    SELECT article_id, (SELECT count(*) FROM pairs WHERE source_id = article_id) AS neighbours,
           (SELECT count(*) FROM corners WHERE corner_id = article_id) AS triangles
    FROM articles)
SELECT *, if(neighbours < 2, 0, triangles / (neighbours * (neighbours - 1) / 2)) AS clustering FROM counts
