"""Models trained on the corpus, its labels and the request log."""
