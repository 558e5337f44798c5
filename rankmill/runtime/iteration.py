"""Utilities for iterative jobs: consistent partitioning, input caching and lineage truncation."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from rankmill.runtime.scratch import checkpoint, store_with_metrics
from rankmill.runtime.session import session_settings, get_shuffle_partitions

# Smaller tasks are not worth the scheduling overhead; larger ones cause memory pressure.
_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 10_000_000

_LOOP_SETTINGS = {
    # AQE would hide the state's partitioning from the next iteration, causing an extra shuffle.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Each iteration aggregates far more keys than fit in the small first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Let identical iterations within a job reuse generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    # IDs and doubles compress poorly, and each state is read only once.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Every iteration rebuilds its plan and explain output, and gains nothing from inferred filters.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


class Loop:
    """Manages the cached DataFrames of one iterative job. Created by ``iterating``."""

    def __init__(self, tasks: int):
        self.tasks = tasks
        self._inputs: list[DataFrame] = []
        self._states: list[DataFrame] = []
        self._kept: list[DataFrame] = []

    def pin(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition and cache an input so that iterations can join on ``keys`` without reshuffling it."""
        self._inputs.append(rows.repartition(self.tasks, *keys).persist())
        return self._inputs[-1]

    def keep(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition and eagerly cache part of a checkpointed state, then unpersist the previous ``keep`` result."""
        self._kept.append(rows.repartition(self.tasks, *keys).persist())
        run_to_end(self._kept[-1])
        while len(self._kept) > 1:
            self._kept.pop(0).unpersist()
        return self._kept[0]

    def advance(
        self, state: DataFrame, metric_exprs: Sequence[Column], durable: bool = True
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Compute the next state and its aliased aggregates in one job, then unpersist the previous state.

        A durable state is checkpointed. Otherwise it is only cached, and is recomputed from the last checkpoint on
        executor loss; its iteration must reference the previous state only once, or the plan doubles in size each time.
        """
        previous_states = list(self._states)
        if durable:
            state, metrics = store_with_metrics(state, checkpoint, metric_exprs)
        else:
            self._states.append(state.persist())
            _, metrics = store_with_metrics(state, run_to_end, metric_exprs)
        for previous_state in previous_states:
            self._states.remove(previous_state.unpersist())
        return state, metrics

    def release(self) -> None:
        """Unpersist all DataFrames cached by this loop."""
        for df in [*self._states, *self._kept, *reversed(self._inputs)]:
            df.unpersist()


@contextmanager
def iterating(
    spark: SparkSession, rows: int, tasks: int | None = None
) -> Iterator[Loop]:
    """Yield a ``Loop`` sized for about ``rows`` rows per iteration.

    ``tasks`` defaults to the session's shuffle partition count, adjusted if partitions would be too small or too large.
    Session settings are overridden inside the block, so concurrent jobs each need their own session.
    """
    preferred_tasks = min(get_shuffle_partitions(spark), rows // _MIN_ROWS_PER_TASK)
    loop = Loop(tasks or max(2, preferred_tasks, math.ceil(rows / _MAX_ROWS_PER_TASK)))
    with session_settings(
        spark, {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(loop.tasks)}
    ):
        try:
            yield loop
        finally:
            loop.release()


def hint_shuffle_hash(state: DataFrame) -> DataFrame:
    """Hint ``state`` as the build side of a shuffle hash join to avoid sorting; the loop bounds its partition size."""
    return state.hint("shuffle_hash")


def run_to_end(rows: DataFrame) -> DataFrame:
    """Force evaluation of all rows by writing to the no-op sink."""
    rows.write.save(format="noop", mode="overwrite")
    return rows
