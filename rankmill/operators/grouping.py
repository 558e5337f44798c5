"""Ranking and numbering rows in groups of any size."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from rankmill.functions import ColumnOrName
from rankmill.runtime.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(position_col, row_number).filter(col(position_col) <= k)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(rows, keys, order, 1, "_position").drop("_position")


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    /,
    **values: Column,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named expression in ``values``.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned evenly, summed within
    each partition, and offset by the group's totals from preceding partitions. Keys must not be null, and the
    ordering should have no ties, since tied rows cannot be split across partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).selectExpr(
            "*", "0 AS _whole", "spark_partition_id() AS _slice"
        )
    )
    group_keys = list(keys) or ["_whole"]
    partition_keys = [*group_keys, "_slice"]
    offset_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *partition_keys,
            *(
                F.sum(name).over(offset_window).alias(f"_before_{name}")
                for name in values
            ),
        )
        .dropna("all", subset=[f"_before_{name}" for name in values])
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(value).over(running_window) + coalesce(f"_before_{name}", lit(0))
        for name, value in values.items()
    }
    # Safe to broadcast: only a partition's first group can start earlier, so there is at most one offset per partition.
    return (
        partitioned.join(broadcast(offsets), partition_keys, "left")
        .withColumns(totals)
        .select(*rows.columns, *values)
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    return with_running_totals(rows, keys, order, **{output_col: lit(1)})
