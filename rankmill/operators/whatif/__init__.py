"""What-if analysis of how adding candidate pages to the corpus would affect ranks and search results."""
