"""PageRank, ranking positions and explanatory reports."""
