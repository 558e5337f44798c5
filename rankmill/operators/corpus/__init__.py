"""Operators for the source corpus: releases, raw lines, articles, edits and reviews."""
