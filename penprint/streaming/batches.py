"""Shared streaming utilities: sources, micro-batch execution and deduplication."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct, substring, to_json, unhex

from penprint.session import overriding
from penprint.sources import files
from penprint.sources.store import Table
from penprint.sources.tables import SCHEMAS, read_table
from penprint.sources.workspace import cached

FILES_PER_BATCH = 10_000
REPLAY_BATCHES = 3
_ROWS_PER_REPLAYED_FILE = (5_000, 1_000_000)
# Late data is never dropped, so state is unbounded. RocksDB keeps it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def compute_batch_size(n_files: int, n_batches: int = REPLAY_BATCHES) -> int:
    """Return the files per batch to process a backlog in `n_batches`, capped at `FILES_PER_BATCH`."""
    return min(max(math.ceil(n_files / n_batches), 1), FILES_PER_BATCH)


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving in `input_dir` with the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    staging_dir: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as several micro-batches to backfill a streaming job."""
    df = read_table(spark, data_dir, table)
    rows_per_batch = max(math.ceil(df.count() / n_batches), 1)
    min_rows, max_rows = _ROWS_PER_REPLAYED_FILE
    rows_per_file = min(
        rows_per_batch,
        max(rows_per_batch // spark.sparkContext.defaultParallelism, min_rows),
        max_rows,
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)
    n_files = len(files.find(spark, staging_dir, "*.parquet"))
    return read_parquet_stream(
        spark, staging_dir, table, compute_batch_size(n_files, n_batches)
    )


def run_batches(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> None:
    """Pass each micro-batch and its ID to `process_batch`, checkpointing under `output_dir`.

    Without a trigger `interval`, such as "1 minute", this returns once all available data is
    processed. After a restart, an uncommitted batch is replayed with the same ID, so handlers use
    that ID as the table version to make their writes idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with overriding(stream.sparkSession, STATE_SETTINGS):
        query = writer.option("checkpointLocation", f"{output_dir}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stateful_batches(
    stream: DataFrame,
    output_dir: str,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> DataFrame:
    """Run a stateful stream into `table` with `run_batches`, and return the table's contents.

    Spark commits a batch's state only when the batch is fully evaluated. Each batch is therefore
    computed once up front, even if it is a replay of one that has already been written.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            batch.count()
            if batch_id > table.version:
                write_batch(batch, batch_id)

    run_batches(stream, output_dir, process_batch, interval)
    return table.read()


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per `key` in the batch where it first occurs, however late duplicates arrive.

    The state holds only a 16-byte digest per key. Tasks deduplicate locally before the shuffle,
    so a hot key cannot overload the task that holds its state.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digest_ids = batch["_digest"].dictionary_encode().indices
            yield batch.take(np.unique(digest_ids, return_index=True)[1])

    digest = substring(unhex(sha2(to_json(struct(*key)), 256)), 1, 16)
    keyed = stream.withColumn("_digest", digest)
    return (
        keyed.mapInArrow(deduplicate_locally, keyed.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
