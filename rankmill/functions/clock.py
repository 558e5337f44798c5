"""Arithmetic on ``timestamp_ntz`` that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, minute, timestamp_add


def time_bucket_start(timestamp_col: str, minutes: int) -> Column:
    """Truncate a timestamp to the start of its time bucket; ``minutes`` must divide a day evenly.

    ``date_trunc`` would convert through the session time zone and shift timestamps in a daylight saving gap.
    """
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    minute_of_day = hour(timestamp_col) * 60 + minute(timestamp_col)
    return timestamp_add("MINUTE", minute_of_day - minute_of_day % minutes, midnight)


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour, aliased as ``hour_start``."""
    return time_bucket_start(timestamp_col, 60).alias("hour_start")


def is_between(timestamp_col: str, first: str | None, last: str | None) -> Column:
    """Check whether a timestamp is in ``[first, last]``. The bounds are strings to avoid time zone conversion."""
    return col(timestamp_col).between(
        *(lit(bound).cast("timestamp_ntz") for bound in (first, last))
    )
