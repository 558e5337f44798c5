"""Named queries over a data folder.

Each query is a function ``(spark, data_dir)`` that wires the folder's tables to the operators and jobs and returns a
DataFrame. Queries that write data take an ``output`` folder, which defaults to a new one in the shared scratch folder.
"""
