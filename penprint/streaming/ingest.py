"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from penprint.operators.corpus import clean_tweets
from penprint.session import overriding, run_concurrently
from penprint.sources import exports
from penprint.sources.store import Table
from penprint.sources.workspace import cached
from penprint.streaming.batches import FILES_PER_BATCH, run_batches

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def _clean_parsed_tweets(parsed: DataFrame) -> DataFrame:
    return clean_tweets(
        exports.select_tweets(parsed), [*exports.RECORD_KEY_COLUMNS, "tweet_id"]
    )


def load_arriving_exports(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append new exports in `inbox` to `clean_tweets` and `problems`, and return `clean_tweets`.

    The stream carries only the paths and sizes of new files, at most `files_per_batch` per
    micro-batch. Only those files are read, and very large files are split across tasks.
    """
    tweets_table = Table(spark, f"{output_dir}/clean_tweets")
    errors_table = Table(spark, f"{output_dir}/problems")

    def ingest_batch(new_files: DataFrame, batch_id: int) -> None:
        with cached(
            exports.parse_records(exports.read_files(spark, dict(new_files.collect())))
        ) as parsed:
            run_concurrently(
                spark,
                lambda: tweets_table.append(_clean_parsed_tweets(parsed), batch_id),
                lambda: errors_table.append(
                    exports.select_validation_errors(parsed), batch_id
                ),
            )

    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(
            pathGlobFilter=exports.FILE_PATTERN, maxFilesPerTrigger=files_per_batch
        )
        .load(inbox)
        .select("path", "length")
    )
    # Cap the listing parallelism. By default Spark launches one listing task per file in a batch,
    # and each task result sent to the driver is far larger than the file's metadata.
    with overriding(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        run_batches(file_stream, output_dir, ingest_batch, interval)
    if not tweets_table.exists():
        return _clean_parsed_tweets(
            exports.parse_records(exports.read_files(spark, {}))
        )
    return tweets_table.read()
