"""Token id co-occurrence statistics for two vocabularies, computed from a corpus of alignments.

A link pairs an occurrence of an A token with an occurrence of a B token in the same group. All
functions here expect the `PACKED_COLUMNS` produced by `align_tokens`. Each row counts as one
document, including duplicates. Rows without tokens have no links, and empty input returns no rows.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, inline, length, struct

from penprint.llm.alignment import ID_BITS, PACKED_COLUMNS, unpack_token_groups
from penprint.llm.batches import (
    split_by_weight,
    counts_to_offsets,
    counts_to_parent_indices,
    ranges,
    to_lists,
    to_struct,
)
from penprint.llm.rows import columns_except, unnest_rows
from penprint.sources.workspace import materialize

# Maximum number of most frequent pairs to broadcast (9 MB). The rest are looked up with a join.
COMMON_PAIRS = 1 << 19
_MAX_CHUNK_BYTES = 1 << 18
# Two token ids and a row index fit into one 64-bit integer.
_ID_MASK = (1 << ID_BITS) - 1
_SCORES_SCHEMA = "n_links long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>"


def count_links(alignments: DataFrame) -> DataFrame:
    """Return (id_a, id_b, n_documents, is_best) for every id pair linked in any document.

    is_best flags the pair with the highest count for each id_a, including ties.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for groups in _unpack_in_chunks(batch.columns):
                row_indices, pairs, _ = _count_group_links(*groups)
                pair_row_keys, _ = np.unique_counts(pairs << ID_BITS | row_indices)
                yield pa.record_batch(
                    [*np.unique_counts(pair_row_keys >> ID_BITS)], ["pair", "n"]
                )

    partial_counts = alignments.select(*PACKED_COLUMNS).mapInArrow(
        count_pairs, "pair long, n long"
    )
    totals = partial_counts.groupBy("pair").agg(F.sum("n").alias("n_documents"))
    counts = totals.selectExpr(
        f"int(pair >> {ID_BITS}) AS id_a",
        f"int(pair & {_ID_MASK}) AS id_b",
        "n_documents",
    )
    # Each window partition is bounded by the size of the other vocabulary.
    max_count = F.max("n_documents").over(Window.partitionBy("id_a"))
    return counts.withColumn("is_best", col("n_documents") == max_count)


def score_links(alignments: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace `PACKED_COLUMNS` with n_links, n_best and count_sum. Other columns pass through.

    `counts` is a materialized result of `count_links`, for this corpus or another. n_best counts
    the links whose pair is_best, and count_sum sums n_documents over all links (0 for unknown
    pairs). Frequent pairs use a broadcast lookup, so only rare links are shuffled.
    """
    pair_counts = counts.selectExpr(
        f"shiftleft(bigint(id_a), {ID_BITS}) | id_b AS pair", "n_documents", "is_best"
    )
    is_common = col("n_documents") >= _common_count_threshold(counts)
    passthrough = struct(*columns_except(alignments, PACKED_COLUMNS))
    scores = _score_common_pairs(pair_counts.where(is_common))
    scored = alignments.select(passthrough.alias("row"), scores.alias("scores"))
    scored = materialize(
        scored.selectExpr("row", "scores.*", "monotonically_increasing_id() key")
    )

    rare_links = scored.select("key", inline("rare")).join(
        pair_counts.where(~is_common), "pair"
    )
    rare_scores = rare_links.groupBy("key").agg(
        expr("sum(if(is_best, times, 0)) AS more_best"),
        expr("sum(times * n_documents) AS more_counts"),
    )
    totals = {
        "n_best": expr("n_best + coalesce(more_best, 0)"),
        "count_sum": expr("count_sum + coalesce(more_counts, 0)"),
    }
    combined = scored.drop("rare").join(rare_scores, "key", "left").withColumns(totals)
    return unnest_rows(combined, "n_links", "n_best", "count_sum")


def groups_digest() -> Column:
    """Return the SHA-256 of a row's groups, serialized like `1,2|7;3|8,9`, or "" if it has none."""

    @arrow_udf("string")
    def hash_groups(*columns: pa.Array) -> pa.Array:
        serialized = (
            text
            for groups in _unpack_in_chunks(columns)
            for text in _spell(*groups).to_pylist()
        )
        return pa.array(
            [hashlib.sha256(text).hexdigest() if text else "" for text in serialized]
        )

    return hash_groups(*PACKED_COLUMNS)


def _spell(
    ids_a: pa.Array, sizes_a: pa.Array, ids_b: pa.Array, sizes_b: pa.Array
) -> pa.Array:
    def serialize_side(ids: pa.Array, sizes: pa.Array) -> pa.Array:
        id_strings = ids.flatten().cast(pa.string())
        return pc.binary_join(
            to_lists(counts_to_offsets(sizes.flatten().to_numpy()), id_strings), ","
        )

    groups = pc.binary_join_element_wise(
        serialize_side(ids_a, sizes_a), serialize_side(ids_b, sizes_b), "|"
    )
    groups_by_row = to_lists(
        counts_to_offsets(sizes_a.value_lengths().to_numpy()), groups
    )
    return pc.binary_join(groups_by_row, ";").cast(pa.binary())


def _unpack_in_chunks(packed: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    for chunk in split_by_weight(
        pc.binary_length(packed[0]).to_numpy() + 1, _MAX_CHUNK_BYTES
    ):
        yield [
            array for column in packed for array in unpack_token_groups(column[chunk])
        ]


def _count_group_links(
    ids_a: pa.Array, sizes_a: pa.Array, ids_b: pa.Array, sizes_b: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, packed pair and link count for each distinct id pair in each group.

    A long run of one letter can form a single group with billions of links but few distinct ids.
    """

    def count_ids(ids: pa.Array, sizes: pa.Array) -> tuple[np.ndarray, ...]:
        groups = counts_to_parent_indices(sizes.flatten().to_numpy())
        keys, counts = np.unique_counts(groups << ID_BITS | ids.flatten().to_numpy())
        return keys >> ID_BITS, keys & _ID_MASK, counts

    groups_a, distinct_a, counts_a = count_ids(ids_a, sizes_a)
    groups_b, distinct_b, counts_b = count_ids(ids_b, sizes_b)
    n_distinct_b = np.bincount(groups_b)
    n_pairs = n_distinct_b[groups_a]
    idx_a = counts_to_parent_indices(n_pairs)
    idx_b = ranges(counts_to_offsets(n_distinct_b)[groups_a], n_pairs)
    row_indices = sizes_a.value_parent_indices().to_numpy()[groups_a]
    return (
        row_indices[idx_a],
        distinct_a[idx_a] << ID_BITS | distinct_b[idx_b],
        counts_a[idx_a] * counts_b[idx_b],
    )


def _common_count_threshold(counts: DataFrame) -> int:
    """Return the smallest power-of-two count threshold met by at most `COMMON_PAIRS` pairs."""
    histogram = counts.groupBy(length(F.bin("n_documents"))).count().collect()
    histogram.sort(reverse=True)
    cumulative = zip(histogram, accumulate(n for _, n in histogram))
    return next((1 << n_bits for (n_bits, _), n in cumulative if n > COMMON_PAIRS), 1)


def _score_common_pairs(common_pairs: DataFrame) -> Column:
    """Score each row against the broadcast `common_pairs`, returning unmatched links in `rare`."""
    broadcast_pairs = common_pairs.sparkSession.sparkContext.broadcast(
        common_pairs.toArrow().to_pandas().set_index("pair")
    )

    @arrow_udf(_SCORES_SCHEMA)
    def score_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score(groups, broadcast_pairs.value)
                for groups in _unpack_in_chunks(columns)
            ]
        )

    return score_batch(*PACKED_COLUMNS)


def _score(groups: Sequence[pa.Array], common_pairs: pd.DataFrame) -> pa.Array:
    row_indices, pairs, link_counts = _count_group_links(*groups)
    lookup_idx = common_pairs.index.get_indexer(pairs)
    common_idx = np.flatnonzero(lookup_idx >= 0)
    rare_idx = np.flatnonzero(lookup_idx < 0)
    offsets = row_indices.searchsorted(np.arange(len(groups[0]) + 1))

    def weighted_sum(column: str) -> np.ndarray:
        weighted = (
            link_counts[common_idx]
            * common_pairs[column].to_numpy()[lookup_idx[common_idx]]
        )
        return np.diff(counts_to_offsets(weighted)[common_idx.searchsorted(offsets)])

    return to_struct(
        n_links=np.diff(counts_to_offsets(link_counts)[offsets]),
        n_best=weighted_sum("is_best"),
        count_sum=weighted_sum("n_documents"),
        rare=to_lists(
            rare_idx.searchsorted(offsets),
            to_struct(pair=pairs[rare_idx], times=link_counts[rare_idx]),
        ),
    )
