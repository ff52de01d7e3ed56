"""Filter a stored table by a batch's keys without shuffling the table."""

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, floor, octet_length
from pyspark.sql.types import IntegralType

from penprint.functions.numeric import total
from penprint.sources import files

BROADCAST_BYTES = 64 << 20
# Below this table size, any join strategy is cheaper than computing statistics on the keys.
SMALL_TABLE_BYTES = 64 << 20
_SMALL_TABLE_FILES = 100
_BYTES_PER_KEY = 32
_KEY_RANGES = 32


class KeySet:
    """A set of join keys made up of all columns of a DataFrame, matched with null-safe equality."""

    def __init__(self, keys: DataFrame):
        self._names = keys.columns
        self._keys = keys.toDF(*[f"_key_{name}" for name in keys.columns])

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, skipping files outside the key ranges."""
        if _is_small(rows):
            return self._join(rows, self._keys, "left_semi")
        return self._join(
            rows.filter(self._is_in_range()), self._sized_keys(), "left_semi"
        )

    def _is_in_range(self) -> Column:
        """Build a range filter. Integer ranges are split so one old key can't defeat pruning."""
        leading_col, key, ranges = (
            col(self._names[0]),
            self._keys[0],
            [self._extent[:2]],
        )
        min_key, max_key = ranges[0]
        if (
            isinstance(self._keys.schema[0].dataType, IntegralType)
            and min_key != max_key
        ):
            normalized_key = (key - float(min_key)) / float(max_key - min_key)
            buckets = self._keys.groupBy(floor(normalized_key * _KEY_RANGES))
            ranges = [row[1:] for row in buckets.agg(F.min(key), F.max(key)).collect()]
        return reduce(
            or_,
            [leading_col.between(*bounds) for bounds in ranges],
            leading_col.isNull(),
        )

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._join(
            rows, self._keys if _is_small(rows) else self._sized_keys(), "left_anti"
        )

    @cached_property
    def _extent(self) -> Row:
        key_bytes = octet_length(concat_ws("", *self._keys.columns)) + _BYTES_PER_KEY
        leading_col = self._keys[0]
        return self._keys.agg(
            F.min(leading_col).alias("lowest"),
            F.max(leading_col).alias("highest"),
            total(key_bytes).alias("size"),
        ).first()

    def _sized_keys(self) -> DataFrame:
        return (
            broadcast(self._keys)
            if self._extent.size <= BROADCAST_BYTES
            else self._keys
        )

    def _join(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        join_conditions = [
            col(name).eqNullSafe(col(f"_key_{name}")) for name in self._names
        ]
        return rows.join(keys, join_conditions, how)


def _is_small(rows: DataFrame) -> bool:
    return files.is_small_input(rows, _SMALL_TABLE_FILES, SMALL_TABLE_BYTES)
