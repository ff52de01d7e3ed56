"""One boosting pass: find the best splits for many tree nodes in a single scan of the rows.

Rows are materialized once, in blocks indexed by split condition (`question`). Tasks aggregate only
the topmost requested nodes and the true children below them, since few rows match any condition.
A false child's histogram is its parent's minus its sibling's. All sums are quantized to a binary
grid, so the subtraction is exact. Each task merges its blocks' histograms and emits them as
compressed partial histograms, one per vocabulary partition. The rows of a small node are shuffled
to a dedicated partition, where its entire subtree is grown.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from penprint.models import passes, subtrees
from penprint.models.features import WordFeatures
from penprint.models.gains import ROOT, SplitRanking, Split, SplitRules
from penprint.models.passes import flatten_vectors, factorize_keys, quantize
from penprint.models.trees import (
    COUNT_RANGE,
    RowsByCondition,
    Tree,
    sum_tree_outputs,
    get_split_conditions,
)
from penprint.session import with_settings
from penprint.sources.workspace import materialize

N_RANKED_SPLITS = 40
# Number of candidate conditions whose outcomes are packed into one bitmask per row.
N_CANDIDATES = 40

# A node is small if its sparse entries exceed neither this count nor this fraction of all entries.
_SMALL_CELLS = 12_000_000
_SMALL_SHARE = 1 / 8
# Draft trees are approximate, so tasks report only the bitmasks with the largest sums, up to this
# many in total, and round the sums to multiples of a step that compresses well.
_COMBINATIONS_REPORTED = 2_000_000
_DRAFT_STEP = 2.0**-10
_WORDS_PER_PART = 50_000
# Above this fraction of the rows, scanning all entries is faster than filtering them by node.
_LARGE_SHARE = 0.6
# A task flushes its buffer once it holds this many sums, which bounds memory usage.
_SUMS_HELD = 2_000_000
_CODEC = "zstd"
# Each record holds either histogram sums, or a small node's row subset and the depth to grow.
_PARTIAL_HISTOGRAM_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "totals": pa.binary(),
        "n_sums": pa.int64(),
        "sums": pa.binary(),
        "levels": pa.int32(),
        "piece": pa.binary(),
    }
)
# This condition (count of the first term >= 0) matches every row, so it represents a whole node.
_ALL_ROWS_ID = 0
_SPLITS_SCHEMA = (
    "node long, gain double, question long, gradient double, hessian double"
)
# Each subtree's node IDs start at a multiple of this value.
_NODES_PER_PARTITION = 1 << 32
# Every pass transfers all blocks to Python, so they are kept compact. Each entry is a two-byte row
# index, grouped by condition. The other arrays are compressed.
_ROW_DTYPE = np.uint16
_ROWS_PER_BLOCK = np.iinfo(_ROW_DTYPE).max + 1
_COMPRESSED_DTYPES = {
    "labels": np.bool_,
    "margins": np.float64,
    "steps": np.int64,
    "sizes": np.int32,
}
_BLOCKS_SCHEMA = (
    "n_rows long, n_questions long, rows binary, "
    "labels binary, margins binary, steps binary, sizes binary"
)
_PASS_SPARK_CONF = {
    # Python processes one block while the next is sent, and buffers don't grow with partition size.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    # A pass has a fixed set of tasks, so replanning between stages only adds overhead.
    "spark.sql.adaptive.enabled": "false",
}

# Sorted condition IDs and their sums, as complex numbers (real: gradient, imaginary: hessian).
_Histogram = tuple[np.ndarray, np.ndarray]


class HistogramRequest(NamedTuple):
    """A request for the best splits of the `wanted` nodes. The root is node 0.

    Branch i, a (node, condition) pair, leads to node 2i + 1 if true and 2i + 2 if false.
    `gathered` lists small nodes, each with the depth of the subtree to grow from it.
    """

    branches: Sequence[tuple[int, int]]
    wanted: Sequence[int]
    gathered: Sequence[tuple[int, int]] = ()

    def parent(self, node: int) -> int | None:
        """Return the parent node, or None for the root."""
        return self.branches[(node - 1) // 2][0] if node else None

    def summed(self) -> list[int]:
        """Return the nodes to aggregate from rows. Other requested nodes use subtraction."""
        requested = set(self.wanted)
        return sorted(
            {k - (k % 2 == 0 and self.parent(k) in requested) for k in requested}
        )


class _Block(NamedTuple):
    """Rows with an inverted index: `rows[starts[i]:starts[i + 1]]` match `questions[i]`."""

    labels: np.ndarray
    margins: np.ndarray
    questions: np.ndarray
    starts: np.ndarray
    rows: np.ndarray


def _serialize_block(block: _Block) -> pa.RecordBatch:
    arrays = (
        block.labels,
        block.margins,
        np.diff(block.questions, prepend=0),
        np.diff(block.starts),
    )
    compressed = {
        name: [pa.compress(np.asarray(array, dtype).tobytes(), _CODEC, asbytes=True)]
        for (name, dtype), array in zip(_COMPRESSED_DTYPES.items(), arrays)
    }
    sizes = {"n_rows": [len(block.labels)], "n_questions": [len(block.questions)]}
    return pa.record_batch(
        sizes | {"rows": [block.rows.astype(_ROW_DTYPE).tobytes()]} | compressed
    )


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    def read_array(record: dict, name: str, length_key: str) -> np.ndarray:
        dtype = np.dtype(_COMPRESSED_DTYPES[name])
        n_bytes = record[length_key] * dtype.itemsize
        return np.frombuffer(pa.decompress(record[name], n_bytes, _CODEC), dtype)

    for batch in batches:
        for record in batch.to_pylist():
            labels, margins = (
                read_array(record, name, "n_rows") for name in ("labels", "margins")
            )
            deltas, sizes = (
                read_array(record, name, "n_questions") for name in ("steps", "sizes")
            )
            rows = np.frombuffer(record["rows"], _ROW_DTYPE)
            yield _Block(
                labels, margins, deltas.cumsum(), np.append(0, sizes.cumsum()), rows
            )


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return is_first.nonzero()[0]


def _index(margin: float, vectors: pa.RecordBatch) -> pa.RecordBatch:
    """Convert vectors to indexed blocks. A term with count n matches n conditions."""
    blocks = []
    for offset in range(0, len(vectors), _ROWS_PER_BLOCK):
        chunk = vectors.slice(offset, _ROWS_PER_BLOCK)
        rows, term_ids, counts = flatten_vectors(chunk["term_ids"], chunk["counts"])
        term_offsets = np.cumsum(counts) - counts
        conditions = np.repeat(
            term_ids * COUNT_RANGE + 1 - term_offsets, counts
        ) + np.arange(counts.sum())
        order = conditions.argsort()
        conditions = conditions[order]
        rows = np.repeat(rows, counts)[order]
        starts = _run_starts(conditions)
        row_arrays = (np.asarray(chunk["label"]), np.full(len(chunk), margin))
        blocks.append(
            _serialize_block(
                _Block(
                    *row_arrays, conditions[starts], np.append(starts, len(rows)), rows
                )
            )
        )
    return pa.concat_batches(blocks)


def _rows_by_condition(block: _Block, conditions: Sequence[int]) -> RowsByCondition:
    positions = (
        block.questions.searchsorted(conditions, side) for side in ("left", "right")
    )
    bounds = (block.starts[indices].tolist() for indices in positions)
    return dict(
        zip(
            conditions,
            (block.rows[start:end].astype(np.intp) for start, end in zip(*bounds)),
        )
    )


def _margins(block: _Block, trees: Sequence[Tree]) -> np.ndarray:
    matches = _rows_by_condition(block, get_split_conditions(trees))
    return block.margins + sum_tree_outputs(trees, 0.0, matches, len(block.labels))


def _compute_gradients_and_hessians(
    block: _Block, recent: Sequence[Tree]
) -> np.ndarray:
    """Return each row's gradient and hessian, packed into a complex number."""
    p = 1 / (1 + np.exp(-_margins(block, recent)))
    grad_hess = np.empty(len(p), complex)
    grad_hess.real, grad_hess.imag = quantize(p - block.labels), quantize(p * (1 - p))
    return grad_hess


def _rows_by_node(
    block: _Block, probe: HistogramRequest, nodes: Iterable[int]
) -> dict[int, np.ndarray]:
    """Return the row indices for each node."""
    matches = _rows_by_condition(block, [condition for _, condition in probe.branches])
    node_masks, true_rows = [np.ones(len(block.labels), bool)], []
    for parent, condition in probe.branches:
        true_rows.append(
            matches[condition][node_masks[parent].take(matches[condition])]
        )
        false_mask = node_masks[parent].copy()
        false_mask[true_rows[-1]] = False
        node_masks += [node_masks[parent] ^ false_mask, false_mask]
    return {
        k: true_rows[k // 2] if k % 2 else np.flatnonzero(node_masks[k]) for k in nodes
    }


def _filter_block_by_node(
    block: _Block, node_rows: Mapping[int, np.ndarray]
) -> dict[int, _Block]:
    """Return one block per node, containing only the entries for that node's rows.

    Nodes are processed largest first. Entries that no remaining node needs are pruned along the
    way, so each node scans few entries besides its own.
    """

    def select_entries(*nodes: int) -> tuple[np.ndarray, np.ndarray]:
        mask = np.zeros(len(block.labels), bool)
        for node in nodes:
            mask[node_rows[node]] = True
        indices = mask.take(rows).nonzero()[0]
        if conditions is None:
            sizes = np.diff(indices.searchsorted(block.starts))
            return rows.take(indices), block.questions.repeat(sizes)
        return rows.take(indices), conditions.take(indices)

    rows, conditions, n_retained, node_blocks = block.rows, None, len(block.labels), {}
    pending = sorted(node_rows, key=lambda node: len(node_rows[node]))
    n_remaining = sum(map(len, node_rows.values()))
    while pending:
        if n_remaining < _LARGE_SHARE * n_retained:
            (rows, conditions), n_retained = select_entries(*pending), n_remaining
        n_remaining -= len(node_rows[node := pending.pop()])
        selected_rows, selected_conditions = select_entries(node)
        starts = _run_starts(selected_conditions)
        index_arrays = (
            selected_conditions.take(starts),
            np.append(starts, len(selected_rows)),
            selected_rows,
        )
        node_blocks[node] = _Block(block.labels, block.margins, *index_arrays)
    return node_blocks


def _sum_by_condition(block: _Block, row_values: np.ndarray) -> _Histogram:
    return block.questions, np.add.reduceat(
        row_values.take(block.rows), block.starts[:-1]
    )


def _summarize_block(
    block: _Block, recent: Sequence[Tree], probe: HistogramRequest
) -> tuple[list[complex], list[_Histogram], list[subtrees.RowSubset]]:
    """Return totals and histograms for the summed nodes, and row subsets for the gathered nodes."""
    block = block._replace(rows=block.rows.astype(np.intp))
    summed = probe.summed()
    gathered = [node for node, _ in probe.gathered]
    grad_hess = _compute_gradients_and_hessians(block, recent)
    node_rows = _rows_by_node(block, probe, {*summed, *gathered})
    selective_nodes = [
        node for node in summed if len(node_rows[node]) <= _LARGE_SHARE * len(grad_hess)
    ]
    node_blocks = _filter_block_by_node(
        block, {node: node_rows[node] for node in selective_nodes + gathered}
    )

    def build_histogram(node: int) -> _Histogram:
        if node in node_blocks or len(node_rows[node]) == len(grad_hess):
            return _sum_by_condition(node_blocks.get(node, block), grad_hess)
        masked = np.zeros_like(grad_hess)
        masked[node_rows[node]] = grad_hess.take(node_rows[node])
        return _sum_by_condition(block, masked)

    def build_row_subset(node: int) -> subtrees.RowSubset:
        node_block = node_blocks[node]
        local_indices = np.empty(len(grad_hess), _ROW_DTYPE)
        local_indices[node_rows[node]] = np.arange(len(node_rows[node]))
        index_arrays = (
            node_block.questions,
            np.diff(node_block.starts),
            local_indices.take(node_block.rows),
        )
        return subtrees.RowSubset(grad_hess.take(node_rows[node]), *index_arrays)

    totals = [grad_hess.take(node_rows[node]).sum() for node in summed]
    return (
        totals,
        list(map(build_histogram, summed)),
        list(map(build_row_subset, gathered)),
    )


def _merge_histograms(histograms: Iterable[_Histogram]) -> _Histogram:
    conditions, sums = (np.concatenate(column) for column in zip(*histograms))
    order = conditions.argsort(kind="stable")
    starts = _run_starts(conditions := conditions[order])
    return conditions[starts], np.add.reduceat(sums[order], starts)


def _to_histogram_batch(**columns: Sequence) -> pa.RecordBatch:
    nulls = {
        field.name: pa.nulls(len(columns["part"]), field.type)
        for field in _PARTIAL_HISTOGRAM_SCHEMA
    }
    return pa.RecordBatch.from_pydict(nulls | columns, _PARTIAL_HISTOGRAM_SCHEMA)


def _partition_histograms(
    totals: np.ndarray, block_histograms: Sequence[Sequence[_Histogram]], n_parts: int
) -> pa.RecordBatch:
    """Merge block histograms into one record of node totals and sums per vocabulary partition."""
    node_histograms = [
        _merge_histograms(histograms) for histograms in zip(*block_histograms)
    ]
    node_indices = np.repeat(
        np.arange(len(node_histograms)), [len(keys) for keys, _ in node_histograms]
    )
    conditions, sums = (np.concatenate(column) for column in zip(*node_histograms))
    partition_ids = (conditions // COUNT_RANGE % n_parts).astype(
        np.min_scalar_type(n_parts)
    )
    sizes = np.bincount(partition_ids, minlength=n_parts)
    payloads = []
    for indices in np.split(partition_ids.argsort(kind="stable"), sizes.cumsum()[:-1]):
        measures = sums[indices].view(np.int64).reshape(-1, 2).T
        table = np.concatenate(
            [np.diff(conditions[indices], prepend=0), node_indices[indices], *measures]
        )
        payloads.append(pa.compress(table.view(np.uint8), _CODEC, asbytes=True))
    repeated_totals = [totals.tobytes()] * n_parts
    return _to_histogram_batch(
        part=range(n_parts), totals=repeated_totals, n_sums=sizes, sums=payloads
    )


def _build_partial_histograms(
    recent: Sequence[Tree],
    probe: HistogramRequest,
    n_parts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial histograms and row subsets, flushing whenever the task's buffer is full."""

    def flush() -> Iterator[pa.RecordBatch]:
        totals, histograms, subsets = zip(*buffer)
        if probe.wanted:
            yield _partition_histograms(np.sum(totals, axis=0), histograms, n_parts)
        for partition_id, ((_, depth), node_subsets) in enumerate(
            zip(probe.gathered, zip(*subsets)), n_parts
        ):
            payload = subtrees.pack(subtrees.join(node_subsets))
            yield _to_histogram_batch(
                part=[partition_id], levels=[depth], piece=[payload]
            )

    buffer, n_buffered = [], 0
    for block in _deserialize_blocks(batches):
        buffer.append(_summarize_block(block, recent, probe))
        _, histograms, subsets = buffer[-1]
        n_buffered += sum(len(keys) for keys, _ in histograms) + sum(
            len(subset.rows) for subset in subsets
        )
        if n_buffered >= _SUMS_HELD:
            yield from flush()
            buffer, n_buffered = [], 0
    if buffer:
        yield from flush()


def _aggregate_candidates(
    recent: Sequence[Tree],
    probe: HistogramRequest,
    candidates: Sequence[Sequence[int]],
    n_reported: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum by a key of requested node index (high bits) and candidate bitmask (low bits)."""
    keys = np.zeros(0, np.int64)
    sums = np.zeros(0, complex)
    for block in _deserialize_blocks(batches):
        grad_hess = _compute_gradients_and_hessians(block, recent)
        histograms = [(keys, sums)]
        for node_index, rows in enumerate(
            _rows_by_node(block, probe, probe.wanted).values()
        ):
            bitmasks = np.zeros(len(grad_hess), np.int64)
            for bit, matching_rows in enumerate(
                _rows_by_condition(block, candidates[node_index]).values()
            ):
                bitmasks[matching_rows] |= 1 << bit
            unique_bitmasks, codes = factorize_keys(bitmasks.take(rows))
            node_sums = np.zeros(len(unique_bitmasks), complex)
            np.add.at(node_sums, codes, grad_hess.take(rows))
            histograms.append((node_index << N_CANDIDATES | unique_bitmasks, node_sums))
        keys, sums = _merge_histograms(histograms)
    top_indices = np.sort(np.argsort(-np.abs(sums))[:n_reported])
    quantized = np.rint(sums[top_indices] / _DRAFT_STEP)
    columns = np.diff(keys[top_indices], prepend=0), quantized.real, quantized.imag
    table = np.concatenate([column.astype(np.int64) for column in columns])
    payload = pa.compress(
        table.view(np.uint8).reshape(-1, 8).T.tobytes(), _CODEC, asbytes=True
    )
    yield pa.record_batch({"n_sums": [len(top_indices)], "sums": [payload]})


def _decode_candidate_sums(n_sums: int, sums: bytes) -> _Histogram:
    """Decode the output of one `_aggregate_candidates` task."""
    byte_planes = np.frombuffer(pa.decompress(sums, 3 * 8 * n_sums, _CODEC), np.uint8)
    table = np.frombuffer(
        byte_planes.reshape(8, 3 * n_sums).T.tobytes(), np.int64
    ).reshape(3, n_sums)
    return table[0].cumsum(), (table[1] + 1j * table[2]) * _DRAFT_STEP


def _decode_histograms(partials: pa.Table) -> tuple[np.ndarray, ...]:
    """Decode partial histograms into condition IDs, summed node indices, gradients and hessians."""
    table = np.empty((4, partials["n_sums"].to_numpy().sum()), np.int64)
    offset = 0
    for n, payload in zip(partials["n_sums"].to_pylist(), partials["sums"]):
        chunk = table[:, offset : offset + n]
        offset = offset + n
        decompressed = pa.decompress(payload.as_buffer(), chunk.nbytes, _CODEC)
        chunk[:] = np.frombuffer(decompressed, np.int64).reshape(chunk.shape)
        chunk[0] = chunk[0].cumsum()
    return table[0], table[1], table[2].view(float), table[3].view(float)


def _derive_node_sums(
    probe: HistogramRequest, direct_sums: np.ndarray
) -> list[np.ndarray]:
    """Return sums for the requested nodes, deriving missing ones as parent minus sibling."""
    node_sums = dict(zip(probe.summed(), direct_sums))
    for node in sorted(set(probe.wanted) - node_sums.keys()):
        node_sums[node] = node_sums[probe.parent(node)] - node_sums[node - 1]
    return [node_sums[node] for node in probe.wanted]


def _find_best_splits(
    rules: SplitRules, probe: HistogramRequest, partials: pa.Table
) -> list[SplitRanking]:
    """Return each requested node's totals and best valid splits within one vocabulary partition."""
    totals = sum(
        np.frombuffer(payload, complex) for payload in partials["totals"].to_pylist()
    )
    conditions, node_indices, *measures = _decode_histograms(partials)
    unique_conditions, codes = factorize_keys(conditions)
    # Conditions below the minimum weight overall are below it in every node; pool them in the last column.
    eligible = np.flatnonzero(np.bincount(codes, measures[1]) >= rules.min_leaf_weight)
    columns = np.full(len(unique_conditions), len(eligible))
    columns[eligible] = np.arange(len(eligible))
    dense = np.empty((len(totals), len(eligible) + 1), complex)
    flat_indices = node_indices * dense.shape[1] + columns.take(codes)
    for component, measure in zip((dense.real, dense.imag), measures):
        component[:] = np.bincount(flat_indices, measure, dense.size).reshape(
            dense.shape
        )
    node_stats, conditions = (
        zip(_derive_node_sums(probe, totals), _derive_node_sums(probe, dense[:, :-1])),
        unique_conditions[eligible],
    )
    return [
        rules.rank(node_total, conditions, sums, N_RANKED_SPLITS)
        for node_total, sums in node_stats
    ]


def _build_best_splits_table(
    rules: SplitRules, probe: HistogramRequest, partials: pa.Table
) -> pa.Table:
    """Build a table of node totals and best splits from one partition's partial results."""
    if (depth := partials["levels"][0].as_py()) is None:
        first_node_id, rankings = 0, _find_best_splits(rules, probe, partials)
    else:
        subset = subtrees.join(
            [subtrees.unpack(payload.as_buffer()) for payload in partials["piece"]]
        )
        subtree = dict(
            subtrees.grow_subtree(subset, rules, ROOT, lambda node: len(node) < depth)
        )
        first_node_id, rankings = (
            partials["part"][0].as_py() * _NODES_PER_PARTITION,
            subtree.values(),
        )
    records = [
        (node, *split)
        for node, (*totals, splits) in enumerate(rankings, first_node_id)
        for split in [Split(0.0, _ALL_ROWS_ID, *totals), *splits]
    ]
    return pa.table(list(map(pa.array, zip(*records))), ["node", *Split._fields])


class IndexedRows:
    """Materialized blocks of the training set, with each row's margin from the trees so far."""

    def __init__(self, features: WordFeatures):
        build_index = partial(_index, features.prior_log_odds)
        blocks = passes.partial_sums(
            features.training_vectors, build_index, _BLOCKS_SCHEMA, _ROWS_PER_BLOCK
        )
        self.blocks = with_settings(materialize(blocks), _PASS_SPARK_CONF)
        self._sums_per_side = self.blocks.agg(F.sum("n_questions")).first()[0]
        self._n_tasks = features.n_tasks
        words_per_task = features.sizes.n_features / self._n_tasks
        self._n_parts = self._n_tasks * math.ceil(words_per_task / _WORDS_PER_PART)
        self._small_cells = min(
            _SMALL_CELLS, _SMALL_SHARE * features.sizes.n_occurrences
        )

    @cached_property
    def common_questions(self) -> set[int]:
        """The few frequent conditions whose true children may exceed the small-node threshold."""

        def count_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_blocks(batches):
                sizes = _sum_by_condition(block, np.bincount(block.rows))
                yield pa.record_batch(list(sizes), ["question", "n_cells"])

        sizes_df = self.blocks.mapInArrow(count_entries, "question long, n_cells long")
        frequent_df = passes.sum_by_key(sizes_df, ["question"]).where(
            col("n_cells") > self._small_cells
        )
        return {row.question for row in frequent_df.coalesce(self._n_tasks).collect()}

    def advance(self, trees: Sequence[Tree]) -> None:
        """Add the outputs of `trees` to the margins and materialize the updated blocks."""

        def update_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_blocks(batches):
                yield _serialize_block(block._replace(margins=_margins(block, trees)))

        self.blocks = materialize(
            self.blocks.mapInArrow(update_margins, self.blocks.schema)
        )

    def sum_answers(
        self,
        recent: Sequence[Tree],
        probe: HistogramRequest,
        candidates: Sequence[Sequence[int]],
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return candidate bitmasks and their sums for each requested node, in a lightweight pass.

        Bit i is set if candidate i matches. Bitmasks with small sums may be omitted.
        """
        n_reported = _COMBINATIONS_REPORTED // self._n_tasks
        aggregate = partial(
            _aggregate_candidates, recent, probe, candidates, n_reported
        )
        partials = self.blocks.mapInArrow(
            aggregate, "n_sums long, sums binary"
        ).toArrow()
        keys, sums = _merge_histograms(
            _decode_candidate_sums(**record) for record in partials.to_pylist()
        )
        node_indices, bitmasks = np.divmod(keys, 1 << N_CANDIDATES)
        return [
            (bitmasks[node_indices == k], sums[node_indices == k])
            for k in range(len(candidates))
        ]

    def rank_splits(
        self, recent: Sequence[Tree], probe: HistogramRequest, rules: SplitRules
    ) -> list[SplitRanking]:
        """Rank splits in one pass: requested nodes, then gathered subtrees in `grow_subtree` order.

        The stored margins do not yet include the `recent` trees. Large histograms are shuffled by
        condition, and gathered rows by node. Each task returns only its best splits.
        """

        def select_top_splits(partition: pa.Table) -> pa.Table:
            return _build_best_splits_table(rules, probe, partition)

        n_sums = len(probe.summed()) * self._sums_per_side
        use_shuffle = bool(probe.gathered) or passes.needs_shuffle(n_sums)
        aggregate = partial(
            _build_partial_histograms,
            recent,
            probe,
            self._n_parts if use_shuffle else 1,
        )
        partials_df = self.blocks.mapInArrow(
            aggregate, from_arrow_schema(_PARTIAL_HISTOGRAM_SCHEMA)
        )
        if use_shuffle:
            grouped = partials_df.repartitionById(self._n_tasks, "part").groupBy("part")
            top_splits = grouped.applyInArrow(
                select_top_splits, _SPLITS_SCHEMA
            ).toArrow()
        else:
            top_splits = select_top_splits(partials_df.toArrow())

        totals, splits = {}, defaultdict(list)
        order = np.lexsort(
            (
                rules.lots(top_splits["question"].to_numpy()),
                -top_splits["gain"].to_numpy(),
            )
        )
        for node, *values in zip(
            *(column.to_numpy()[order].tolist() for column in top_splits.columns)
        ):
            split = Split(*values)
            if split.question == _ALL_ROWS_ID:
                totals[node] = split.gradient, split.hessian
            elif len(splits[node]) < N_RANKED_SPLITS:
                splits[node].append(split)
        return [SplitRanking(*totals[node], splits[node]) for node in sorted(totals)]
