"""Aggregation passes over training vectors, for what MLlib cannot compute on sparse text.

In each pass, every task reduces its rows to partial sums by key, which are then combined.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many partial sums are collected directly, which avoids a shuffle in every pass.
UNSHUFFLED_ROWS = 6_000_000
CELLS_PER_BLOCK = 1_000_000

_MAX_SHORT_SUM_LENGTH = 24


class ConvergenceError(RuntimeError):
    """Raised when a fit exhausts its passes without reaching its tolerance."""


def quantize(values: np.ndarray) -> np.ndarray:
    """Round values to 28 fractional bits so that their sums are exact and order-independent."""
    return np.rint(values * 2.0**28) / 2.0**28


def flatten_vectors(
    term_ids: pa.ListArray, counts: pa.ListArray
) -> tuple[np.ndarray, ...]:
    """Flatten sparse vectors into coordinate (COO) arrays of row index, term_id and count."""
    cells = (term_ids.value_parent_indices(), term_ids.flatten(), counts.flatten())
    return tuple(array.to_numpy() for array in cells)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and each input key's index into them, without sorting."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


class SegmentSummer:
    """Reusable segment sum that adds `values[source_indices[i]]` to segment `segment_ids[i]`.

    Most segments are short. Those of equal length are gathered into a matrix and summed together,
    which is faster than `np.bincount` and avoids a temporary array of all cells.
    """

    def __init__(self, segment_ids: np.ndarray, source_indices: np.ndarray):
        sizes = np.bincount(segment_ids)
        ordered = segment_ids.astype(np.int64)
        ordered <<= 32
        ordered |= source_indices
        ordered.sort()
        ordered &= (1 << 32) - 1
        starts = sizes.cumsum() - sizes
        is_long = sizes > _MAX_SHORT_SUM_LENGTH
        self._is_long, self._tables = is_long, []
        for size in np.flatnonzero(np.bincount(sizes[~is_long])):
            segments = np.flatnonzero(sizes == size)
            self._tables.append(
                (segments, ordered.take(starts[segments] + np.arange(size)[:, None]))
            )
        self._long_sources = ordered[is_long.repeat(sizes)]
        self._long_starts = sizes[is_long].cumsum() - sizes[is_long]

    def __call__(self, values: np.ndarray) -> np.ndarray:
        sums = np.empty(len(self._is_long))
        for segment_ids, source_indices in self._tables:
            sums[segment_ids] = values.take(source_indices).sum(axis=0)
        sums[self._is_long] = np.add.reduceat(
            values.take(self._long_sources), self._long_starts
        )
        return sums


def lookup_term_values(
    term_ids: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Look up each term in `wanted`, defaulting to 0. `term_ids` must be sorted ascending."""
    indices = term_ids.searchsorted(wanted)
    return np.append(values, 0.0)[indices] * (
        np.append(term_ids, -1)[indices] == wanted
    )


def partial_sums(
    vectors: DataFrame,
    summarize: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_rows: float = math.inf,
) -> DataFrame:
    """Apply `summarize` to blocks of rows with about `CELLS_PER_BLOCK` cells.

    Batches are not concatenated if the resulting block would exceed `max_rows`.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_cells, n_rows = [], 0, 0
        for batch in batches:
            if buffer and (
                n_cells >= CELLS_PER_BLOCK or n_rows + len(batch) > max_rows
            ):
                yield summarize(pa.concat_batches(buffer))
                buffer, n_cells, n_rows = [], 0, 0
            buffer.append(batch)
            n_cells += len(batch["counts"].values)
            n_rows += len(batch)
        if buffer:
            yield summarize(pa.concat_batches(buffer))

    return vectors.mapInArrow(summarize_partition, schema)


def needs_shuffle(max_rows: int) -> bool:
    """Return whether `max_rows` partial sums are too many to collect to the driver."""
    return max_rows > UNSHUFFLED_ROWS


def sum_by_key(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns."""
    totals = [F.sum(name).alias(name) for name in sums.columns if name not in keys]
    return sums.groupBy(*keys).agg(*totals)
