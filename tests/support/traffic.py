"""Collect shuffle metrics for the Spark jobs run in a block of code."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def shuffled(spark):
    """Yield a metrics object, populated on exit with the ``rows`` and ``bytes`` shuffled by the block's jobs.

    ``written`` is the number of rows those jobs wrote to files.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace(rows=0, bytes=0, written=0)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        metrics.rows += stage.shuffleWriteRecords()
        metrics.bytes += stage.shuffleWriteBytes()
        metrics.written += stage.outputRecords()
