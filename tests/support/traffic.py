"""Measure the shuffle writes of the Spark jobs run within a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    n_rows: int = 0
    n_bytes: int = 0


@contextmanager
def shuffle_traffic(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle write metrics that are populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long-running session, the status store evicts skipped stages first.
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.n_rows += stage.shuffleWriteRecords()
            metrics.n_bytes += stage.shuffleWriteBytes()
