"""Collect data transfer metrics for the Spark jobs run by a block of code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter populated on exit with the block's completed tasks, result bytes and shuffle records written."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.update(
                returned_bytes=stage.resultSize(),
                shuffled_rows=stage.shuffleWriteRecords(),
            )
            metrics.update(tasks=stage.numCompleteTasks())
