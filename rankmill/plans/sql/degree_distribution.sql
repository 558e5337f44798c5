WITH degrees AS (
    SELECT 'in' AS direction, indeg AS degree, page_rank FROM graph_nodes
    UNION ALL
    SELECT 'out', outdeg, page_rank FROM graph_nodes)
SELECT direction, degree, count(*) AS articles,
       (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS at_least,
       avg(page_rank) AS mean_rank
FROM degrees
GROUP BY direction, degree
