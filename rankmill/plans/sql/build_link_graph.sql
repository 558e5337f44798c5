SELECT article_id, outdeg, targets FROM graph_nodes
