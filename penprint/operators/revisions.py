"""Deduplicate tweet versions and apply their changes incrementally to stored counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct, when

from penprint.operators.ranking import first_per_group

VERSION_COLUMNS = ["received_at", "delivery_id"]


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery of each tweet, dropping rows with a null tweet_id."""
    keyed_df = feed.filter(col("tweet_id").isNotNull())
    return first_per_group(
        keyed_df, ["tweet_id"], [desc(name) for name in VERSION_COLUMNS]
    )


def deliveries_without_id(feed: DataFrame) -> DataFrame:
    """Return the distinct deliveries with a null tweet_id."""
    return feed.filter(col("tweet_id").isNull()).distinct()


def newer_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming tweets that are new or newer than the stored row, added as `previous`.

    A stored row with null version columns is treated as older than any delivery.
    """
    stored_row = struct(*stored.drop("previous").columns)
    previous = stored.select("tweet_id", stored_row.alias("previous"))
    stored_version = struct(*[f"previous.{name}" for name in VERSION_COLUMNS])
    is_first_version = col("previous.received_at").isNull()
    is_newer = struct(*VERSION_COLUMNS) > stored_version
    return incoming.join(previous, "tweet_id", "left").filter(
        is_first_version | is_newer
    )


def signed_changes(upserts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit `columns` with `sign` 1 for each new version and -1 for each replaced version."""
    added = struct(*columns, lit(1).alias("sign"))
    removed = struct(*[f"previous.{name}" for name in columns], lit(-1).alias("sign"))
    changes = when(col("previous").isNull(), array(added)).otherwise(
        array(added, removed)
    )
    return upserts.select(inline(changes))


def apply_count_deltas(
    stored: DataFrame, deltas: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add signed deltas to stored counts. Every non-key column of `deltas` is a count."""
    sums = [F.sum(name).alias(name) for name in deltas.columns if name not in key_cols]
    return (
        stored.select(deltas.columns).unionByName(deltas).groupBy(*key_cols).agg(*sums)
    )
