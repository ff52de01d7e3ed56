"""Detect passages from evaluation benchmarks in a training corpus."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    octet_length,
    pmod,
    sha2,
    sort_array,
    xxhash64,
)

from penprint.llm.batches import make_text_udf
from penprint.llm.rows import append_struct_fields, unnest_rows, nest_rows
from penprint.llm.wu_manber import WindowSearch
from penprint.sources.workspace import materialize

PART_BYTES = 8 << 20
_BYTES_PER_ITEM = 16
_RESULT_COLUMNS = ["n_words", "hit_words", "item_ids"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add n_words, hit_words and item_ids to a DataFrame with a `text` column.

    Words are delimited by ASCII punctuation, spaces and control characters, with A-Z lower-cased.
    A window is `window` consecutive words of a `benchmark` row (item_id, text), or all words of a
    shorter row. hit_words holds the zero-based positions of the words in any matched window.
    item_ids holds the distinct item ids of those windows, as strings. Both are sorted.

    The search tables are sent to the executors to avoid shuffling the documents. A benchmark
    larger than `part_bytes` is searched in partitions of that size, with one corpus scan each.

    Null and empty texts have no words in either input, and long texts are never truncated. An item
    with a null id contributes to hit_words but not to item_ids. Duplicate items count once, and
    duplicate documents each get a result. An empty benchmark matches nothing, and an empty corpus
    returns no rows. Other columns pass through unless they share a name with an output column.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    first_partition, *other_partitions = _partition_benchmark(
        items.distinct(), part_bytes
    )
    results = append_struct_fields(
        nest_rows(documents, "text"),
        _search_partition(first_partition, window),
        _RESULT_COLUMNS,
    )
    if other_partitions:
        extra_hits = _aggregate_hits_by_text(
            documents.select("text"), other_partitions, window
        )
        joined = results.join(
            extra_hits, sha2("text", 256) == extra_hits["digest"], "left"
        )
        results = joined.withColumns(
            {
                name: expr(f"concat({name}, coalesce(more_{name}, array()))")
                for name in _RESULT_COLUMNS[1:]
            }
        )
    normalized_cols = {
        name: sort_array(array_distinct(array_compact(name)))
        for name in _RESULT_COLUMNS[1:]
    }
    return unnest_rows(results.withColumns(normalized_cols), *_RESULT_COLUMNS)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the rows of `documents`, unchanged, for which `find_contamination` finds no match."""
    results = find_contamination(nest_rows(documents, "text"), benchmark, **options)
    return unnest_rows(results.filter("size(hit_words) = 0"))


def _partition_benchmark(items: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Hash-partition the items so each partition, minus its largest item, fits in `part_bytes`."""
    item_size = octet_length(concat_ws("", "item_id", "text")) + _BYTES_PER_ITEM
    n_partitions = 1
    while True:
        partition_id = pmod(xxhash64("item_id", "text"), n_partitions)
        sizes = items.groupBy(partition_id).agg(
            (F.sum(item_size) - F.max(item_size)).alias("size")
        )
        max_size = sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= part_bytes:
            return [items.filter(partition_id == i) for i in range(n_partitions)]
        n_partitions = math.ceil(1.1 * n_partitions * max_size / part_bytes)


def _search_partition(partition: DataFrame, window: int) -> Column:
    item_ids, texts = (
        column.combine_chunks() for column in partition.toArrow().columns
    )
    schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return make_text_udf(WindowSearch(item_ids, texts, window), schema)("text")


def _aggregate_hits_by_text(
    texts: DataFrame, partitions: list[DataFrame], window: int
) -> DataFrame:
    """Aggregate hits by text digest. Tasks hold one benchmark partition's tables at a time."""
    partition_hits = []
    for partition in partitions:
        hits = append_struct_fields(
            texts, _search_partition(partition, window), _RESULT_COLUMNS
        ).filter("size(hit_words) > 0")
        keyed_hits = hits.select(
            sha2("text", 256).alias("digest"), *_RESULT_COLUMNS[1:]
        )
        partition_hits.append(materialize(keyed_hits.distinct()))
    aggregations = [
        flatten(collect_list(name)).alias(f"more_{name}")
        for name in _RESULT_COLUMNS[1:]
    ]
    return reduce(DataFrame.union, partition_hits).groupBy("digest").agg(*aggregations)
