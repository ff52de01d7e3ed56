"""Join a DataFrame to a lookup table when the join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from penprint.functions.numeric import total

MAX_HOT_KEYS = 50_000
MIN_HOT_KEY_ROWS = 200


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Inner- or left-join `df` to `lookup`, using a broadcast join for hot keys.

    `lookup` must be materialized and have one row per key, with that key's row count in `df` as `n`.
    A hot key holds more than 1 / `MAX_HOT_KEYS` of the rows, so fewer than `MAX_HOT_KEYS` entries
    are broadcast. Rows with hot keys are not shuffled. `df` is read twice.
    """
    n_rows, max_key_rows = lookup.agg(total("n"), F.max("n")).first()
    hot_key_threshold = max(n_rows // MAX_HOT_KEYS, MIN_HOT_KEY_ROWS)
    join_keys = list(join_keys)
    is_hot = col("n") > hot_key_threshold
    if (max_key_rows or 0) <= hot_key_threshold:
        return df.join(lookup, join_keys, how)
    hot_lookup = broadcast(lookup.filter(is_hot))
    non_hot_joined = df.join(hot_lookup, join_keys, "anti").join(
        lookup.filter(~is_hot), join_keys, how
    )
    return df.join(hot_lookup, join_keys).unionByName(non_hot_joined)
