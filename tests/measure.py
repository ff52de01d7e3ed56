"""Helpers for collecting Spark job metrics for a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Metrics aggregated over all jobs in a `measuring` block, populated when the block exits."""

    n_jobs: int = 0
    n_tasks: int = 0
    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0


@contextmanager
def measuring(spark: SparkSession) -> Iterator[JobMetrics]:
    """Collect metrics for the Spark jobs submitted by the current thread."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = list(sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag))
    metrics.n_jobs = len(job_ids)
    status_tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    }
    # Ignore stages missing from the status store: Spark evicts skipped stages first, and they did no work.
    for stage_id in filter(status_tracker.getStageInfo, stage_ids):
        stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.n_tasks += stage_data.numCompleteTasks()
        metrics.read_rows += stage_data.inputRecords()
        metrics.shuffled_rows += stage_data.shuffleWriteRecords()
        metrics.shuffled_bytes += stage_data.shuffleWriteBytes()
