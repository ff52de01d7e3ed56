"""Tiled pairwise comparison within candidate groups, so that no group has to fit in one task.

Each group is hash-partitioned into blocks by node. If a = b, the tile (group, a, b) holds one block
and all its rows are compared pairwise. Otherwise it holds two blocks, and the left rows (`leads` is
true) are compared with the right rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode, expr, greatest, least, lit

from penprint.llm.batches import split_by_weight, counts_to_offsets, ranges

_BYTES_PER_BATCH = 1 << 20
_PAIRS_PER_BATCH = 1 << 16


def block_id_sql(n_blocks: str) -> str:
    """Build SQL that hashes `node` to a block ID."""
    return f"pmod(hash(node), {n_blocks})"


def assign_to_tiles(members: DataFrame, blocks_sql: str) -> DataFrame:
    """Assign each member to a single-block tile for every block in the array `blocks_sql`."""
    assignments = members.withColumn("a", explode(expr(blocks_sql)))
    return assignments.withColumns({"b": col("a"), "leads": lit(False)})


def assign_unresolved_pair_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that each unresolved member is paired with every other member exactly once.

    A group's unresolved (`is_loose`) members span `n_loose_blocks`, and the rest span `n_blocks`.
    """
    # Unresolved blocks are numbered from 0 upwards and resolved blocks from -1 downwards.
    own_block = f"if(is_loose, {block_id_sql('n_loose_blocks')}, -1 - {block_id_sql('n_blocks')})"
    other_blocks = "sequence(if(is_loose, -n_blocks, 0), n_loose_blocks - 1)"
    block_pairs = members.filter("n_loose_blocks > 0").selectExpr(
        "*", f"{own_block} AS own", f"explode({other_blocks}) AS other"
    )
    tile_cols = {"a": least("own", "other"), "b": greatest("own", "other")}
    assignments = block_pairs.withColumns(tile_cols | {"leads": expr("own < other")})
    return assignments.drop("own", "other", "is_loose", "n_loose_blocks")


def map_tiles(
    assignments: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    sort_key: Column | str,
) -> DataFrame:
    """Apply `compare` to batches of complete tiles, with each side sorted by `sort_key`.

    `assignments` must have an `n_bytes` column.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(compare, _rebatch_by_tile(batches))

    tiled = assignments.selectExpr(
        "*", "a != b AS is_two_sided", "xxhash64(group, a, b) AS tile"
    )
    partitioned = tiled.drop("a", "b").repartition("tile")
    return partitioned.sortWithinPartitions("tile", desc("leads"), sort_key).mapInArrow(
        process_partition, schema
    )


def tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each tile, followed by the end offset of the last."""
    tile_ids = batch["tile"].to_numpy()
    return np.concatenate(
        [[0], np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1, [len(tile_ids)]]
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows along tile boundaries. A large tile gets its own batch."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        starts = tile_offsets(combined)[:-1]
        tile_bytes = np.diff(counts_to_offsets(combined["n_bytes"].to_numpy())[starts])
        for chunk in split_by_weight(tile_bytes, _BYTES_PER_BATCH):
            yield combined[starts[chunk.start] : starts[chunk.stop]]
        pending = [combined[starts[-1] :]]
    yield from pending


def iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of candidate pairs as (left, right) row indices, sorted by `left`.

    All tiles advance together in rounds of 1, 2, 4, ... rows, so early results can prune later
    comparisons.
    """
    offsets = tile_offsets(batch)
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    row_indices = np.arange(len(batch))
    is_left, is_two_sided = (
        np.asarray(batch[name]) for name in ("leads", "is_two_sided")
    )
    right_starts = np.repeat(starts + np.add.reduceat(is_left, starts), sizes)
    first_candidate = np.where(is_two_sided, right_starts, row_indices + 1)
    n_candidates = np.where(
        is_two_sided & ~is_left, 0, np.repeat(offsets[1:], sizes) - first_candidate
    )

    round_ids = np.log2(row_indices - np.repeat(starts, sizes) + 1).astype(int)
    for round_id in range(round_ids.max() + 1):
        active_rows = np.flatnonzero((round_ids == round_id) & (n_candidates > 0))
        for chunk in split_by_weight(n_candidates[active_rows], _PAIRS_PER_BATCH):
            counts = n_candidates[active_rows[chunk]]
            yield np.repeat(active_rows[chunk], counts), ranges(
                first_candidate[active_rows[chunk]], counts
            )


def union_clusters(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the clusters of each pair under the smaller root."""
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
