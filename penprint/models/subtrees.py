"""Grow the entire subtree below a small node locally, in the task that receives its rows.

Few texts contain any given term, so a tree is a chain of large "no" branches with small subtrees
attached. Those subtrees hold most of the nodes and can be grown without rescanning the other rows.
See Panda, Herbach, Basu and Bayardo, PLANET: massively parallel learning of tree ensembles, 2009.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from penprint.functions import packing
from penprint.models.gains import Node, SplitRanking, SplitRules, children

# Process cells in chunks of this size so that temporary arrays stay in the CPU cache.
_CELLS_PER_CHUNK = 1 << 15


class RowSubset(NamedTuple):
    """A subset of rows with an inverted index from split conditions to matching rows.

    `both` packs each row's two split statistics into a complex number. `rows` concatenates the
    posting lists, with `sizes[i]` entries for condition `questions[i]`.
    """

    both: np.ndarray
    questions: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray


class _Cells(NamedTuple):
    """Sparse COO matrix in which row `rows[i]` satisfies condition `questions[columns[i]]`."""

    both: np.ndarray
    questions: np.ndarray
    rows: np.ndarray
    columns: np.ndarray


def join(subsets: Sequence[RowSubset]) -> RowSubset:
    """Concatenate subsets and reindex their rows. A condition may get several posting lists."""
    row_stats, conditions, sizes, rows = zip(*subsets)
    all_rows = np.concatenate(rows, dtype=np.int32)
    offset = 0
    n_rows = 0
    for subset in subsets:
        all_rows[offset : offset + len(subset.rows)] += n_rows
        offset = offset + len(subset.rows)
        n_rows = n_rows + len(subset.both)
    sizes = np.concatenate(sizes, dtype=np.int32)
    return RowSubset(
        np.concatenate(row_stats), np.concatenate(conditions), sizes, all_rows
    )


def pack(subset: RowSubset) -> bytes:
    """Serialize a row subset to compressed bytes."""
    arrays = (
        subset.both.view(float),
        np.diff(subset.questions, prepend=0),
        subset.sizes,
        subset.rows,
    )
    lists = [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays]
    return packing.serialize_table(pa.record_batch(lists, list(RowSubset._fields)))


def unpack(buffer: pa.Buffer) -> RowSubset:
    """Deserialize a row subset written by `pack`."""
    row_stats, deltas, sizes, rows = (
        column[0].values.to_numpy() for column in packing.deserialize_table(buffer)
    )
    return RowSubset(row_stats.view(complex), deltas.cumsum(), sizes, rows)


def grow_subtree(
    subset: RowSubset, rules: SplitRules, root: Node, can_split: Callable[[Node], bool]
) -> Iterator[tuple[Node, SplitRanking]]:
    """Yield the best split of `root`, whose rows are `subset`, and of its splittable descendants.

    Nodes are yielded in preorder, with the "yes" branch before the "no" branch.
    """

    def split_node(
        node: Node, cells: _Cells, histogram: np.ndarray
    ) -> Iterator[tuple[Node, SplitRanking]]:
        in_node = np.ones(len(cells.both), bool)
        node_total = cells.both.sum()
        while can_split(node):
            ranking = rules.rank(node_total, cells.questions, histogram, 1)
            yield node, ranking
            if not any(map(can_split, child_nodes := children(node, ranking))):
                return
            split_column = int((cells.questions == ranking.splits[0].question).argmax())
            rows = cells.rows[cells.columns == split_column]
            rows = rows[in_node[rows]]
            in_node[rows] = False
            columns, yes_cells = _select_rows(cells, rows)
            histogram[columns] -= (yes_histogram := _build_histogram(yes_cells))
            yield from split_node(child_nodes[0], yes_cells, yes_histogram)
            node = child_nodes[1]
            node_total = node_total - yes_cells.both.sum()

    encoded = pa.array(subset.questions).dictionary_encode()
    columns = encoded.indices.to_numpy().repeat(subset.sizes)
    cells = _Cells(subset.both, encoded.dictionary.to_numpy(), subset.rows, columns)
    return split_node(root, cells, _build_histogram(cells))


def assign_nodes(
    roots: Iterable[Node], rankings: Iterator[SplitRanking], max_depth: int
) -> Iterator[tuple[Node, SplitRanking]]:
    """Pair the preorder rankings that `grow_subtree` produced for `roots` with their nodes."""
    for node in roots:
        if len(node) < max_depth:
            yield node, (ranking := next(rankings))
            yield from assign_nodes(children(node, ranking), rankings, max_depth)


def _build_histogram(cells: _Cells) -> np.ndarray:
    histogram = np.zeros(len(cells.questions), complex)
    for offset in range(0, len(cells.rows), _CELLS_PER_CHUNK):
        chunk = slice(offset, offset + _CELLS_PER_CHUNK)
        np.add.at(histogram, cells.columns[chunk], cells.both.take(cells.rows[chunk]))
    return histogram


def _indices_to_mask(indices: np.ndarray, n: int) -> np.ndarray:
    mask = np.zeros(n, bool)
    mask[indices] = True
    return mask


def _renumber(values: np.ndarray, selected: np.ndarray, n: int) -> np.ndarray:
    index_map = np.empty(n, np.int32)
    index_map[selected] = np.arange(len(selected))
    return index_map.take(values)


def _select_rows(cells: _Cells, rows: np.ndarray) -> tuple[np.ndarray, _Cells]:
    """Return the columns that `rows` use and their submatrix, with rows and columns reindexed."""
    n_rows = len(cells.both)
    n_columns = len(cells.questions)
    row_mask = _indices_to_mask(rows, n_rows)
    cell_mask = np.empty(len(cells.rows), bool)
    for offset in range(0, len(cells.rows), _CELLS_PER_CHUNK):
        chunk = slice(offset, offset + _CELLS_PER_CHUNK)
        cell_mask[chunk] = row_mask.take(cells.rows[chunk])
    cell_indices = cell_mask.nonzero()[0]
    cell_rows = cells.rows.take(cell_indices)
    cell_columns = cells.columns.take(cell_indices)
    columns = _indices_to_mask(cell_columns, n_columns).nonzero()[0]
    reindexed = _renumber(cell_rows, rows, n_rows), _renumber(
        cell_columns, columns, n_columns
    )
    return columns, _Cells(
        cells.both.take(rows), cells.questions.take(columns), *reindexed
    )
