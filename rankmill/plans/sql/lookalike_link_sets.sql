WITH entries AS (SELECT article_id, outdeg, unnest(targets) AS target_id FROM graph_nodes WHERE outdeg >= 5),
pairs AS (
    SELECT low.article_id AS low_id, high.article_id AS high_id, low.outdeg + high.outdeg AS sizes, count(*) AS shared
    FROM entries AS low JOIN entries AS high ON low.target_id = high.target_id AND low.article_id < high.article_id
    GROUP BY ALL)
SELECT low_id, high_id, shared, shared / (sizes - shared) AS jaccard FROM pairs WHERE 5 * shared >= 4 * (sizes - shared)
