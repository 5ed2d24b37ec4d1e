"""Measure shuffle writes using Spark's stage metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    rows: int = 0
    size: int = 0


@contextmanager
def shuffling(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Measure the shuffle rows and bytes written by jobs in the block. The yielded metrics are populated on exit."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage_id in {
        job_stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for job_stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.rows += stage.shuffleWriteRecords()
            metrics.size += stage.shuffleWriteBytes()
