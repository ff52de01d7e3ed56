"""Tests that operators return the same rows when executor shuffle files are lost mid-job."""

import threading
from contextlib import contextmanager

import pytest

from penprint.llm import queries
from tests.compare import collect_sorted_rows

SECONDS_BETWEEN_LOSSES = 0.15
MIN_DETECTED_LOSSES = 3


@contextmanager
def losing_shuffles(spark, group):
    """Simulate losing every executor by repeatedly removing shuffle outputs until stages fail.

    Spark allows four attempts per stage, so fault injection stops before any stage can exhaust them.
    Yields a function that returns the number of stage retries.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def count_retries():
        jobs = filter(
            None,
            map(status_tracker.getJobInfo, status_tracker.getJobIdsForGroup(group)),
        )
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            stage.currentAttemptId
            for stage in map(status_tracker.getStageInfo, stage_ids)
            if stage
        )

    def remove_shuffle_outputs():
        while (
            not stop_event.wait(SECONDS_BETWEEN_LOSSES)
            and count_retries() < MIN_DETECTED_LOSSES
        ):
            map_output_tracker.removeOutputsOnExecutor(sc._jsc.sc().env().executorId())

    fault_injector = threading.Thread(target=remove_shuffle_outputs)
    sc.setLocalProperty("spark.jobGroup.id", group)
    fault_injector.start()
    try:
        yield count_retries
    finally:
        stop_event.set()
        fault_injector.join()
        sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.documents_without_repeated_lines,
        queries.near_duplicate_groups,
    ],
)
def test_result_is_unchanged_after_shuffle_loss(spark, sample_dir, query):
    with losing_shuffles(spark, query.__name__) as count_retries:
        recovered_rows = collect_sorted_rows(query(spark, sample_dir))
    assert count_retries() > 0
    assert recovered_rows == collect_sorted_rows(query(spark, sample_dir))
