"""Inverted index construction and search operators."""
