"""Batch jobs that combine operators, write outputs and report results."""
