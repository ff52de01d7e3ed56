"""Test that a stream's reads, writes and retained state do not grow with the number of batches."""

import random
from pathlib import Path

import pytest

from penprint.functions.preparation import TextPreprocessor
from penprint.plans import inputs
from penprint.sources.store import Table
from penprint.sources.workspace import make_unique_path
from penprint.streaming import current, ingest, monitors
from penprint.streaming.batches import read_parquet_stream
from tests.archives import make_delivery, write_rows
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def stream_of(spark, tmp_path_factory):
    def make_stream(table, batches):
        input_dir = tmp_path_factory.mktemp("inbox")
        for batch_id, rows in enumerate(batches):
            write_rows(input_dir / f"{batch_id:03}.parquet", table, rows)
        return read_parquet_stream(spark, str(input_dir), table, files_per_batch=1)

    return make_stream


@pytest.mark.side_by_side
def test_compaction_preserves_latest_tweets_across_many_batches(spark, stream_of):
    batches = [
        [
            make_delivery(2 * n, n, n % 7, text=f"take {n}"),
            make_delivery(2 * n + 1, n, 100 + n, text="new"),
        ]
        for n in range(40)
    ]
    output_dir = make_unique_path(spark, "long")
    latest_df = current.track_latest_tweets(
        stream_of("tweet_feed", batches), output_dir
    )
    expected = {row["tweet_id"]: row["text"] for rows in batches for row in rows}
    assert collect_sorted_rows(latest_df, "tweet_id", "text") == sorted(
        expected.items()
    )
    table = Table(spark, f"{output_dir}/tweets")
    assert table.version == 39
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 5


@pytest.mark.side_by_side
def test_batch_rewrites_rankings_only_for_affected_dates(spark, stream_of):
    batches = [
        [{"time": f"2016-07-0{day}", "text": f"w{day} both"}] for day in (1, 2, 3, 1)
    ]
    output_dir = make_unique_path(spark, "daily")
    ranking_df = monitors.track_daily_terms(
        stream_of("tweets", batches), TextPreprocessor.raw(), output_dir
    )
    counts = [
        (date.day, n)
        for date, n in collect_sorted_rows(
            ranking_df.filter("term = 'both'"), "date", "n"
        )
    ]
    assert counts == [(1, 2), (2, 1), (3, 1)]
    table = Table(spark, f"{output_dir}/daily_terms")
    assert [table.changes(version).count() for version in range(4)] == [2, 2, 2, 2]


@pytest.mark.side_by_side
def test_state_store_uses_rocksdb_and_excludes_text(spark, awkward_dir, stream_of):
    output_dir = make_unique_path(spark, "scores")
    text = random.Random(0).randbytes(5_000).hex()
    feed_df = stream_of("tweet_feed", [[make_delivery(1, 0, 1, text=text)] * 50] * 2)
    model_path = inputs.fit_and_save_author_model(spark, awkward_dir, output_dir)
    assert monitors.score_feed(feed_df, model_path, "ann", output_dir).count() == 1
    assert (
        "RocksDBStateStoreProvider"
        in Path(output_dir, "progress/offsets/0").read_text()
    )
    (state_metadata,) = (
        spark.read.format("state-metadata").load(f"{output_dir}/progress").collect()
    )
    assert state_metadata.operatorName == "dedupe"
    changelogs = [
        path.read_bytes()
        for path in Path(output_dir).glob("progress/state/*/*/*.changelog")
    ]
    assert 0 < sum(map(len, changelogs)) < 2_000


@pytest.mark.side_by_side
def test_empty_input_directory_produces_empty_table(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("inbox"))
    assert (
        ingest.load_arriving_exports(
            spark, input_dir, make_unique_path(spark, "none")
        ).collect()
        == []
    )


def test_batches_leave_no_checkpoints_or_caches(
    spark, awkward_dir, stream_of, monkeypatch
):
    output_dir = make_unique_path(spark, "tidy")
    export_dir = inputs.create_export_folder(spark, awkward_dir)
    feed_df = stream_of(
        "tweet_feed", [[make_delivery(1, 0, 1, handle="ann", text="wall")]]
    )
    model_path = inputs.fit_and_save_author_model(spark, awkward_dir, output_dir)
    monkeypatch.setattr(
        type(feed_df), "checkpoint", lambda _: pytest.fail("a checkpoint was written")
    )
    monitors.score_feed(feed_df, model_path, "ann", f"{output_dir}/scored")
    ingest.load_arriving_exports(spark, export_dir, f"{output_dir}/loaded")
    current.keep_learning(
        feed_df, model_path, spark.range(0).toDF("tweet_id"), "ann", f"{output_dir}/new"
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
