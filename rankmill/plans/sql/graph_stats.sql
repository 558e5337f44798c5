SELECT count(*) AS nodes, coalesce(sum(outdeg), 0)::BIGINT AS edges, count(*) FILTER (outdeg = 0) AS dangling,
       count(*) FILTER (indeg = 0) AS orphans, count(*) FILTER (indeg + outdeg = 0) AS isolated,
       coalesce(max(outdeg), 0) AS max_outdeg, coalesce(max(indeg), 0) AS max_indeg
FROM graph_nodes
