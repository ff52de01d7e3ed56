"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, using the default file system if it has no scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files."""
    return sum(
        get_size_in_bytes(rows.sparkSession, unquote(path))
        for path in rows.inputFiles()
    )


def is_small_input(rows: DataFrame, max_files: int, max_bytes: int) -> bool:
    """Return whether a DataFrame has input files, with a count and total size below the limits."""
    paths = rows.inputFiles()
    sizes = (get_size_in_bytes(rows.sparkSession, unquote(path)) for path in paths)
    return 0 < len(paths) < max_files and sum(sizes) < max_bytes


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".unfinished")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


@contextmanager
def temporary_subfolder(
    spark: SparkSession, parent: str, purpose: str
) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete it when the context exits."""
    folder = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)
