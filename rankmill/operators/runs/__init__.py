"""Validation of run output files against their ground truth files.

Each check takes ``(line_id, run_id, file_name, line_text)`` rows from any number of runs. Missing files are treated as
empty, and no file needs to fit in a single task.
"""
