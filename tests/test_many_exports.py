"""Test streaming ingestion of many small export files."""

from penprint.sources import exports
from penprint.streaming.ingest import load_arriving_exports
from tests.compare import collect_sorted_rows
from tests.measure import measuring


def test_batch_file_listing_uses_one_task_per_core(spark, tmp_path, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # Generate synthetic export files.
    for i in range(n_cores + 40):
        (input_dir / f"export_{i}.csv").write_text(f"id,text\n{i},hello\n")
    original_read_files = exports.read_files
    task_counts = []

    def spy_read_files(*args):
        with measuring(spark) as metrics:
            records_df = original_read_files(*args)
        task_counts.append(metrics.n_tasks)
        return records_df

    monkeypatch.setattr(exports, "read_files", spy_read_files)
    tweets_df = load_arriving_exports(spark, str(input_dir), str(tmp_path / "output"))
    assert collect_sorted_rows(tweets_df, "file_id", "tweet_id") == [
        (i, i) for i in range(n_cores + 40)
    ]
    assert task_counts == [n_cores]
