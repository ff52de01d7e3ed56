"""Manage the folder shared by all executors for checkpoints and ad-hoc run outputs."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from penprint.session import overriding
from penprint.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave that unset. It gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="penprint-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lost partitions are recomputed; no files remain."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str, release_shuffles: bool = True
) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to the shared folder and reads it back.

    A stored table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    This uses a session-wide setting: disable `release_shuffles` when other jobs run concurrently.
    The tables are deleted when the context exits: `materialize` anything that must outlive it.
    """
    with files.temporary_subfolder(spark, get_shared_folder(spark), purpose) as folder:

        def write_scratch_table(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            with overriding(
                rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS if release_shuffles else {}
            ):
                rows.write.parquet(path)
            return rows.sparkSession.read.schema(rows.schema).parquet(path)

        yield write_scratch_table
