"""Deterministic train/test splits and folds of exact size.

Rows are ordered by a seeded hash of their unique key. A split is therefore independent of input
order and partitioning, and a retried task selects the same rows.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    shiftright,
    substring,
    when,
)

from penprint.operators.numbering import (
    range_count,
    running_total,
    running_total_in_groups,
)

# Default seed and training fractions.
SEED = 32984
TRAIN_SHARE = Fraction(4, 5)
STRATIFIED_TRAIN_SHARE = Fraction(7, 10)

MAX_ROWS_SORTED = 100_000
_DIGITS_PER_STEP = 3
_DIGITS_PER_RANGE = 4


def _digest(key: str, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def _as_fraction(share: Fraction | float) -> Fraction:
    if not 0 <= share <= 1:
        raise ValueError(f"the training share must lie between 0 and 1: {share}")
    return Fraction(str(share))


def _find_first_test_row(places: DataFrame, share: Fraction) -> Row | None:
    """Find the first row after the training set by refining its digest prefix with histograms."""
    prefix, offset = "", None
    while True:
        next_prefix = substring("digest", 1, len(prefix) + _DIGITS_PER_STEP)
        histogram = sorted(places.groupBy(next_prefix).count().collect())
        if offset is None:
            offset = int(share * sum(bucket_size for _, bucket_size in histogram))
        previous_prefix = prefix
        for prefix, bucket_size in histogram:
            if offset < bucket_size:
                break
            offset -= bucket_size
        else:
            return None
        places = places.filter(col("digest").startswith(prefix))
        if bucket_size <= MAX_ROWS_SORTED or prefix == previous_prefix:
            return places.orderBy("digest", "key").offset(offset).first()


def random_split(
    rows: DataFrame, key: str, share: Fraction | float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add an is_train column that is true for exactly floor(share * n) rows.

    Only the split boundary is computed, using the key column. The input rows are not shuffled.
    """
    digest = _digest(key, seed)
    sort_keys = rows.select(digest.alias("digest"), col(key).alias("key"))
    cutoff = _find_first_test_row(sort_keys, _as_fraction(share))
    if cutoff is None:
        return rows.withColumn("is_train", lit(True))
    is_train = when(col(key) < cutoff.key, digest <= cutoff.digest).otherwise(
        digest < cutoff.digest
    )
    return rows.withColumn("is_train", is_train)


def stratified_split(
    rows: DataFrame,
    key: str,
    stratum_col: str,
    share: Fraction | float = STRATIFIED_TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add an is_train column that is true for exactly ceil(share * n) rows per non-null stratum."""
    share = _as_fraction(share)
    digest = _digest(key, seed)
    bucket = substring(digest, 1, _DIGITS_PER_RANGE)
    ranked = running_total_in_groups(
        rows, [stratum_col], bucket, [digest, key], lit(1), "_place", total_name="_size"
    )
    is_train = (col("_place") - 1) * share.denominator < col("_size") * share.numerator
    return ranked.select(*rows.columns, is_train.alias("is_train"))


def assign_folds(
    rows: DataFrame, key: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a `fold` column from 1 to `n_folds`. Fold sizes differ by at most one row."""
    digest = _digest(key, seed)
    digest_prefix = conv(substring(digest, 1, 8), 16, 10).cast("long")
    bucket = shiftright(digest_prefix * range_count(rows.sparkSession), 32)
    ranked = running_total(rows, bucket, [digest, key], lit(1), "_place")
    fold = ((col("_place") - 1) % n_folds + 1).cast("int")
    return ranked.select(*rows.columns, fold.alias("fold"))
