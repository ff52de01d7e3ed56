"""Readers for training corpus tables and tokenizer vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from penprint.sources import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, such as `documents`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file as bytes. A bare file name is resolved against TOKENIZER_DIR."""
    if "/" not in path:
        if not (tokenizer_dir := os.environ.get(TOKENIZER_DIR_ENV_VAR)):
            raise ValueError(
                f"give the full path of {path}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        path = f"file://{os.path.abspath(tokenizer_dir)}/{path}"
    return files.read_bytes(spark, path)
