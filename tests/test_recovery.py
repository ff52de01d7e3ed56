"""Tests that interrupted and restarted jobs produce the same tables as uninterrupted runs."""

from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from penprint.jobs.archive import Archive
from penprint.jobs.training import classify_exports
from penprint.models.saved import load_model
from penprint.plans import bayes_sql, inputs, live_sql, loading_sql
from penprint.plans.inputs import TARGET_AUTHOR
from penprint.sources import files
from penprint.sources.store import Table
from penprint.sources.tables import read_table
from penprint.sources.workspace import make_unique_path
from penprint.streaming import current, ingest, monitors
from penprint.streaming.batches import replay_as_stream, read_parquet_stream
from tests.archives import make_delivery, write_rows
from tests.compare import assert_matches_sql, collect_sorted_rows

pytestmark = pytest.mark.side_by_side

NULL_ID_DELIVERIES_SQL = "SELECT DISTINCT * FROM tweet_feed WHERE tweet_id IS NULL"


class RecoveryHarness:
    """Injects a failure into a job and restarts it against the same output directory."""

    def __init__(self, spark, failure_points):
        self.output = make_unique_path(spark, "resumed")
        self.stops = failure_points

    def resumed(self, job, table_name, version, after=False):
        """Fail `job` just before or after it commits a table version, then rerun to completion."""
        self.stops[f"{self.output}/{table_name}/{version:012d}"] = after
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped on purpose"
        ):
            job(self.output)
        return job(self.output)


@pytest.fixture(scope="module")
def new_run(spark):
    original_publish = files.publish_text
    failure_points = {}

    def publish_with_fault_injection(session, path, text):
        fail_after_commit = failure_points.pop(path.rsplit("-", 2)[0], None)
        if fail_after_commit is not False:
            original_publish(session, path, text)
        if fail_after_commit is not None:
            raise InterruptedError("stopped on purpose")

    with patch.object(files, "publish_text", publish_with_fault_injection):
        yield partial(RecoveryHarness, spark, failure_points)


@pytest.fixture(scope="module")
def stream_of(spark, awkward_dir):
    return lambda table_name: replay_as_stream(
        spark, awkward_dir, table_name, make_unique_path(spark, "inbox")
    )


def test_export_classification_recovers_from_failure(spark, awkward_dir, new_run):
    harness = new_run()
    export_dir = inputs.create_export_folder(spark, awkward_dir)
    stop_words = inputs.stop_words(spark, awkward_dir)
    job = partial(
        classify_exports, spark, export_dir, target=TARGET_AUTHOR, stop_words=stop_words
    )
    harness.resumed(job, "predictions", 0)
    expected_sql_by_table = {
        "clean_tweets": loading_sql.CLEAN_EXPORTED_TWEETS,
        "problems": loading_sql.EXPORT_VALIDATION_ERRORS,
    }
    for table_name, expected_sql in expected_sql_by_table.items():
        actual_df = Table(spark, f"{harness.output}/{table_name}").read()
        assert_matches_sql(actual_df.drop("file_name"), expected_sql, awkward_dir)
    accuracy_df = Table(spark, f"{harness.output}/accuracy").read().select("accuracy")
    expected_sql = f"SELECT DISTINCT accuracy FROM ({bayes_sql.EXPORT_PREDICTIONS})"
    assert_matches_sql(accuracy_df, expected_sql, awkward_dir)


def test_merge_recovers_with_overlapping_out_of_order_feeds(
    spark, awkward_dir, new_run
):
    def update_archive(condition, output_dir):
        archive = Archive(spark, output_dir)
        archive.create(read_table(spark, awkward_dir, "tweets"))
        archive.count_terms(inputs.build_clean_term_config(spark, awkward_dir))
        archive.merge(read_table(spark, awkward_dir, "tweet_feed").filter(condition))
        archive.refresh_matrix()
        return archive

    harness = new_run()
    harness.resumed(partial(update_archive, "minute(received_at) >= 2"), "tweets", 1)
    archive = harness.resumed(
        partial(update_archive, "minute(received_at) <= 2"), "author_terms", 2
    )
    expected_matrix_sql = (
        f"SELECT author, term, n FROM ({loading_sql.REFRESHED_AUTHOR_MATRIX})"
    )
    assert_matches_sql(archive.tweets(), loading_sql.MERGED_TWEETS, awkward_dir)
    assert_matches_sql(archive.matrix(), expected_matrix_sql, awkward_dir)
    assert_matches_sql(archive.unidentified(), NULL_ID_DELIVERIES_SQL, awkward_dir)


def test_streaming_export_ingestion_recovers_from_failure(spark, awkward_dir, new_run):
    harness = new_run()
    input_dir = inputs.create_export_folder(spark, awkward_dir)
    job = partial(ingest.load_arriving_exports, spark, input_dir, files_per_batch=4)
    loaded_df = harness.resumed(job, "problems", 1).drop("file_name")
    assert_matches_sql(loaded_df, live_sql.LOADED_EXPORTS, awkward_dir)
    errors_df = Table(spark, f"{harness.output}/problems").read().drop("file_name")
    assert_matches_sql(errors_df, loading_sql.EXPORT_VALIDATION_ERRORS, awkward_dir)


def test_latest_tweet_tracking_recovers_from_failure(
    spark, awkward_dir, new_run, stream_of
):
    harness = new_run()
    job = partial(current.track_latest_tweets, stream_of("tweet_feed"))
    latest_df = harness.resumed(job, "tweets", 1, after=True)
    assert_matches_sql(latest_df, live_sql.LATEST_TWEETS, awkward_dir)
    assert_matches_sql(
        Table(spark, f"{harness.output}/unidentified").read(),
        NULL_ID_DELIVERIES_SQL,
        awkward_dir,
    )


@pytest.mark.parametrize("after", [False, True])
def test_activity_tracking_recovers_from_failure(
    awkward_dir, new_run, stream_of, after
):
    job = partial(current.track_activity, stream_of("tweet_feed"))
    activity_df = new_run().resumed(job, "activity", 1, after)
    assert_matches_sql(activity_df, live_sql.FEED_ACTIVITY_BY_DATE, awkward_dir)


def test_activity_applies_newer_tweet_versions_and_ignores_stale_ones(
    spark, tmp_path_factory
):
    input_dir = tmp_path_factory.mktemp("inbox")
    output_dir = make_unique_path(spark, "activity")
    versions = [
        (make_delivery(1, 10, 7, handle="ann", text="one"), [("ann", 1.0)]),
        (make_delivery(2, 20, 7, handle=None, text="now two"), [(None, 2.0)]),
        (make_delivery(3, 15, 7, handle="bo", text="late and old"), [(None, 2.0)]),
    ]
    for batch_index, (version, expected) in enumerate(versions):
        write_rows(input_dir / f"{batch_index}.parquet", "tweet_feed", [version])
        activity_df = current.track_activity(
            read_parquet_stream(spark, str(input_dir), "tweet_feed"), output_dir
        )
        assert collect_sorted_rows(activity_df, "author", "avg_words") == expected


@pytest.mark.parametrize("after", [False, True])
def test_keyword_reporting_recovers_from_failure(
    spark, awkward_dir, new_run, stream_of, after
):
    watchlist_df = read_table(spark, awkward_dir, "keyword_patterns")
    job = partial(monitors.report_keywords, stream_of("tweet_feed"), watchlist_df)
    matches_df = new_run().resumed(job, "keyword_contexts", 1, after)
    assert_matches_sql(matches_df, live_sql.FEED_KEYWORD_CONTEXTS, awkward_dir)


@pytest.mark.parametrize("after", [False, True])
def test_daily_term_tracking_recovers_from_failure(
    spark, awkward_dir, new_run, stream_of, after
):
    preprocessor = inputs.build_clean_term_config(spark, awkward_dir)
    job = partial(monitors.track_daily_terms, stream_of("tweets"), preprocessor)
    ranking_df = new_run().resumed(job, "daily_terms", 1, after)
    assert_matches_sql(ranking_df, live_sql.DAILY_TOP_TERMS, awkward_dir)


def test_feed_scoring_recovers_from_failure(spark, awkward_dir, new_run, stream_of):
    model_path = inputs.fit_and_save_author_model(
        spark, awkward_dir, make_unique_path(spark, "model")
    )
    job = partial(
        monitors.score_feed, stream_of("tweet_feed"), model_path, TARGET_AUTHOR
    )
    scores_df = new_run().resumed(job, "scores", 1, after=True)
    assert_matches_sql(scores_df, live_sql.FEED_SCORES, awkward_dir)


def test_incremental_training_recovers_from_failure(
    spark, awkward_dir, new_run, stream_of
):
    model_path = inputs.fit_and_save_author_model(
        spark, awkward_dir, make_unique_path(spark, "model")
    )
    known_ids_df = read_table(spark, awkward_dir, "tweets").select("tweet_id")
    job = partial(
        current.keep_learning,
        stream_of("tweet_feed"),
        model_path,
        known_ids_df,
        TARGET_AUTHOR,
    )
    model = new_run().resumed(job, "model", 2, after=True)
    assert_matches_sql(model.likelihoods(), live_sql.UPDATED_MODEL, awkward_dir)
    assert_matches_sql(
        load_model(spark, model_path).likelihoods(), bayes_sql.MODEL, awkward_dir
    )
