"""The input tables and their declared schemas."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from penprint.session import overriding
from penprint.sources import files

_TWEET_FIELDS = {
    "tweet_id": "long",
    "handle": "string",
    "text": "string",
    "is_retweet": "boolean",
    "original_author": "string",
    "time": "string",
    "lang": "string",
    "retweet_count": "long",
    "favorite_count": "long",
    "source_url": "string",
}
TWEET_COLUMNS = list(_TWEET_FIELDS)
_TWEET_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _TWEET_FIELDS.items()
)

SCHEMAS = {
    "tweets": _TWEET_SCHEMA,
    "tweet_feed": f"delivery_id long, received_at timestamp_ntz, {_TWEET_SCHEMA}",
    "tweet_files": "file_id long, file_name string, content string",
    "new_texts": "text_id long, text string",
    "explain_requests": "request_id long, tweet_id long, requested_at timestamp_ntz",
    "stop_words": "word string, lexicon string",
    "keyword_patterns": "pattern_id long, keyword string",
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
}

# Counting distinct terms and pairs needs about thirty times the text's on-disk size in memory.
COUNTED_BYTES_PER_TASK = 6 << 20

_ROW_GROUP_BYTES = 128 << 20
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder with the declared schema of `table`."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`."""
    return read_parquet(spark, f"{data_dir}/{table}.parquet", table)


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores by its unique key; return a large one unchanged.

    Tokenizing costs far more than reading, and having few Parquet row groups would limit its
    parallelism. An input with at least one row group per core is never shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = files.is_small_input(rows, n_cores, n_cores * _ROW_GROUP_BYTES)
    return rows.repartition(n_cores, key) if is_small else rows


@contextmanager
def counting_tasks(rows: DataFrame) -> Iterator[int]:
    """Yield the number of tasks needed to count an input's terms with bounded memory per task.

    Within the context, the shuffle partition count is raised if needed to meet the same bound.
    """
    spark = rows.sparkSession
    min_partitions = math.ceil(files.get_input_bytes(rows) / COUNTED_BYTES_PER_TASK)
    has_enough_partitions = min_partitions <= int(
        spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    )
    with overriding(
        spark,
        (
            {}
            if has_enough_partitions
            else {_SHUFFLE_PARTITIONS_SETTING: str(min_partitions)}
        ),
    ):
        yield max(min_partitions, spark.sparkContext.defaultParallelism)


def load_default_stop_words() -> tuple[str, ...]:
    """Return the Snowball English stop words, derived from MLlib's slightly longer list."""
    words = set(StopWordsRemover.loadDefaultStopWords("english"))
    return tuple(sorted(words - {"can", "just", "now", "s", "t", "don"}))


def collect_stop_words(
    stop_words: DataFrame, lexicon: str = "english"
) -> tuple[str, ...]:
    """Collect one lexicon's distinct words from a (word, lexicon) table for a `TextPreprocessor`."""
    lexicon_words = stop_words.filter(col("lexicon") == lexicon)
    return tuple(sorted(lexicon_words.agg(collect_set("word")).first()[0]))
