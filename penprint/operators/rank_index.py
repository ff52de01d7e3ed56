"""Look up keys by rank and ranks by key without sorting the table.

The index stores key ranges and their row counts. It is built with one partial aggregation, so only
counts are shuffled. A lookup filters the scan to the relevant ranges and recursively subdivides
large ones, so only the keys of a few small ranges are ever collected to the driver.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Sequence
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from penprint.sources.store import Table, write_table

# Split a range into at most MAX_RANGES subranges, repeating until each has at most RANGE_ROWS rows.
MAX_RANGES = 16_384
RANGE_ROWS = 8_192
_RANGES_PER_BATCH = 32


class KeyRange(NamedTuple):
    """A range of `n` keys from `low` to `high` inclusive, preceded by `before` smaller keys."""

    low: int
    high: int
    n: int
    before: int

    def keys(self) -> tuple[int, int]:
        """Return the first and last key."""
        return self.low, self.high

    def ranks(self) -> tuple[int, int]:
        """Return the first and last rank."""
        return self.before + 1, self.before + self.n


class RankIndex:
    """An index of `rows` on a unique, non-null integer `key`. Ranks are 1-based."""

    def __init__(self, rows: DataFrame, key: str, ranges: Sequence[KeyRange]):
        self.rows = rows
        self.key = key
        self.ranges = ranges

    @classmethod
    def build(cls, rows: DataFrame, key: str) -> Self:
        """Build an index for a table, reading only its key column."""
        full_range = KeyRange(
            *rows.agg(F.min(key), F.max(key), count(key)).first(), before=0
        )
        index = cls(rows, key, [full_range] if full_range.n else [])
        return (
            cls(rows, key, index._divide([full_range]))
            if full_range.n > RANGE_ROWS
            else index
        )

    @classmethod
    def load(cls, rows: DataFrame, path: str) -> Self:
        """Load the index that `save` wrote for these rows."""
        table = Table(rows.sparkSession, path)
        ranges = sorted(KeyRange(*row) for row in table.read().collect())
        return cls(rows, table.properties()["key"], ranges)

    def save(self, path: str) -> None:
        """Write the key ranges (at most `MAX_RANGES`) to `path`."""
        schema = ", ".join(f"{name} long" for name in KeyRange._fields)
        ranges = self.rows.sparkSession.createDataFrame(
            list(map(tuple, self.ranges)), schema
        )
        write_table(ranges.coalesce(1), path, {"key": self.key})

    @property
    def n_rows(self) -> int:
        """The number of indexed rows."""
        return sum(key_range.n for key_range in self.ranges)

    def select(self, ranks: Collection[int]) -> dict[int, int]:
        """Map each rank to its key, omitting out-of-range ranks."""
        matches = self._find(sorted(set(ranks)), KeyRange.ranks, self.ranges)
        return {
            rank: int(range_keys[rank - key_range.before - 1])
            for rank, key_range, range_keys in matches
        }

    def rank(self, keys: Collection[int]) -> dict[int, int]:
        """Map each key to its rank, omitting keys that are not in the table."""
        matches = self._find(sorted(set(keys)), KeyRange.keys, self.ranges)
        return {
            k: key_range.before + bisect_right(range_keys, k)
            for k, key_range, range_keys in matches
            if k in range_keys
        }

    def _find(
        self,
        targets: Sequence[int],
        get_bounds: Callable[[KeyRange], tuple[int, int]],
        ranges: Sequence[KeyRange],
    ) -> list[tuple[int, KeyRange, np.ndarray]]:
        """Return (target, range, range keys) for each target within the bounds of a leaf range."""

        def get_targets_in_range(key_range: KeyRange) -> Sequence[int]:
            first, last = get_bounds(key_range)
            return targets[bisect_left(targets, first) : bisect_right(targets, last)]

        matches = []
        for batch in batched(filter(get_targets_in_range, ranges), _RANGES_PER_BATCH):
            if large_ranges := [
                key_range for key_range in batch if key_range.n > RANGE_ROWS
            ]:
                matches += self._find(targets, get_bounds, self._divide(large_ranges))
            if leaf_ranges := [
                key_range for key_range in batch if key_range.n <= RANGE_ROWS
            ]:
                ranges_with_keys = zip(leaf_ranges, self._keys_of(leaf_ranges))
                matches += [
                    (target, key_range, keys)
                    for key_range, keys in ranges_with_keys
                    for target in get_targets_in_range(key_range)
                ]
        return matches

    def _within(self, ranges: Sequence[KeyRange]) -> DataFrame:
        conditions = (
            f"key BETWEEN {key_range.low}L AND {key_range.high}L"
            for key_range in ranges
        )
        return self.rows.select(col(self.key).alias("key")).filter(
            " OR ".join(conditions)
        )

    def _keys_of(self, ranges: Sequence[KeyRange]) -> list[np.ndarray]:
        keys = np.sort(self._within(ranges).toArrow()["key"].to_numpy())
        keys_per_range = np.split(
            keys, keys.searchsorted([key_range.low for key_range in ranges[1:]])
        )
        self._check_counts([len(range_keys) for range_keys in keys_per_range], ranges)
        return keys_per_range

    def _divide(self, ranges: Sequence[KeyRange]) -> list[KeyRange]:
        """Split each range into equal-width subranges and count their rows."""
        if any(
            key_range.high - key_range.low + 1 < key_range.n for key_range in ranges
        ):
            raise ValueError(f"{self.key} is not unique")
        subrange_id = coalesce(
            *(
                _subrange_id(range_id, key_range)
                for range_id, key_range in enumerate(ranges)
            )
        )
        subrange_stats = (
            self._within(ranges)
            .groupBy(subrange_id)
            .agg(F.min("key"), F.max("key"), count("*"))
        )
        subranges, row_counts = [], [0] * len(ranges)
        for (range_id, _), low, high, n in sorted(subrange_stats.collect()):
            subranges.append(
                KeyRange(low, high, n, ranges[range_id].before + row_counts[range_id])
            )
            row_counts[range_id] += n
        self._check_counts(row_counts, ranges)
        return subranges

    def _check_counts(self, counts: list[int], ranges: Sequence[KeyRange]) -> None:
        if counts != [key_range.n for key_range in ranges]:
            raise RuntimeError(
                f"the table has changed since its index of {self.key} was built"
            )


def _subrange_id(range_id: int, key_range: KeyRange) -> Column:
    n_subranges = min(4 * key_range.n // RANGE_ROWS, MAX_RANGES - 1)
    shift = ((key_range.high - key_range.low) // n_subranges).bit_length()
    is_in_range = col("key").between(key_range.low, key_range.high)
    return when(
        is_in_range, expr(f"struct({range_id}, shiftright(bigint(key), {shift}))")
    )
