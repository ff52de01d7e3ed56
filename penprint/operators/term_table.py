"""Skew-aware joins of term occurrences to a vocabulary or model that grows with the corpus."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

BROADCAST_BYTES = 64 << 20
_BYTES_PER_NUMBER = 16
_MAX_COMMON_TERM_LENGTH = 64
_LANES = 1 << 16


def _estimate_row_bytes(n_values: int) -> int:
    return _BYTES_PER_NUMBER * (n_values + 2)


class TermTable:
    """A stored lookup table with a `term`, its frequency `n`, and numeric value columns.

    If a term has several rows, its frequency is divided evenly among them.
    """

    def __init__(self, rows: DataFrame, summed: Sequence[str] = ()):
        self.rows = rows
        self._summed = ("n", *summed)

    @cached_property
    def totals(self) -> Row:
        """Table-level aggregates: n_terms, term_bytes, and sums of `n` and the `summed` columns."""
        exprs = {"n_terms": "1", "term_bytes": "octet_length(term)"}
        exprs |= {name: name for name in self._summed}
        sums = [f"coalesce(sum({expr}), 0) AS {name}" for name, expr in exprs.items()]
        return self.rows.selectExpr(*sums).first()

    def fits_broadcast(self, n_values: int = 1) -> bool:
        """Return whether the table, with `n_values` numeric columns, fits in `BROADCAST_BYTES`."""
        size_bytes = self.totals.term_bytes + self.totals.n_terms * _estimate_row_bytes(
            n_values
        )
        return size_bytes <= BROADCAST_BYTES

    def attach(
        self,
        occurrences: DataFrame,
        *values: Column | str,
        together: Sequence[str] = (),
    ) -> DataFrame:
        """Left-join numeric `values`, computed once per term, to `occurrences` in a single scan.

        The table is broadcast if its measured size fits in `BROADCAST_BYTES`. Otherwise only the
        common terms are broadcast, which cover most occurrences and every hot key, and rare terms
        use a shuffle join. Rows with common or null terms pass through that shuffle on a salted
        key and get their values afterwards. Rows with equal `together` columns, such as a document
        key, share a salt, so a per-document sum can partially aggregate them before it shuffles.
        """
        if self.fits_broadcast(len(values)):
            return occurrences.join(
                broadcast(self.rows.select("term", *values)), "term", "left"
            )

        # Fewer than `max_rows` rows can each account for over 1 / `max_rows` of all occurrences.
        max_rows = max(
            BROADCAST_BYTES
            // (_estimate_row_bytes(len(values)) + _MAX_COMMON_TERM_LENGTH),
            1,
        )
        is_short = octet_length("term") <= _MAX_COMMON_TERM_LENGTH
        is_common = is_short & (col("n") > self.totals.n // max_rows)
        term, payload = col("term"), struct(*values)
        common = self.rows.filter(is_common).select(term, payload.alias("_common"))
        rare = self.rows.filter(~is_common).select(
            term.alias("_rare_term"), payload.alias("_rare")
        )

        common_flags = (
            common.select(term).distinct().withColumn("_is_common", lit(True))
        )
        flagged = occurrences.join(broadcast(common_flags), "term", "left")
        use_salt = col("_is_common").isNotNull() | term.isNull()
        salt = pmod(xxhash64(*(together or occurrences.columns)), _LANES)
        join_key = when(
            use_salt, salt.cast(occurrences.schema["term"].dataType)
        ).otherwise(term)
        joined = (
            flagged.withColumn("_key", join_key)
            .join(rare, (col("_key") == col("_rare_term")) & ~use_salt, "left")
            .join(broadcast(common), "term", "left")
            .withColumn("_found", coalesce("_common", "_rare"))
        )
        return joined.select(*flagged.drop("_is_common").columns, "_found.*")

    def restrict(self, occurrences: DataFrame) -> DataFrame:
        """Filter `occurrences` to the rows whose `term` is in the table."""
        joined = self.attach(occurrences, col("n").alias("_frequency"))
        return joined.filter(col("_frequency").isNotNull()).select(occurrences.columns)
