"""Row-level column expressions that use only Spark's built-in functions."""

from pyspark.sql import Column

ColumnOrName = Column | str
