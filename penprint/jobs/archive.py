"""Incremental updates of the tweet archive and its author-term matrix from a delivery feed.

Both tables are upserted, so the cost of an update scales with the feed rather than the archive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from penprint.functions.preparation import TextPreprocessor
from penprint.operators import revisions
from penprint.operators.frequencies import term_counts
from penprint.session import run_concurrently
from penprint.sources.store import Table
from penprint.sources.tables import TWEET_COLUMNS, spread
from penprint.sources.workspace import cached

_AUTHOR_TERM_KEY = ["author", "term"]


def upsert_counts(
    table: Table, deltas: DataFrame, key: Sequence[str], version: int
) -> None:
    """Apply signed deltas (one row per key) to a counts table, exactly once per version."""
    if version > table.version:
        with cached(deltas):
            existing = table.read(matching=deltas.select(*key))
            table.upsert(
                revisions.apply_count_deltas(existing, deltas, key), key, version
            )


def _filter_authored_tweets(tweets: DataFrame) -> DataFrame:
    return tweets.filter(col("handle").isNotNull()).withColumnRenamed(
        "handle", "author"
    )


class Archive:
    """Manage the `tweets`, `unidentified` and `author_terms` tables in one directory."""

    def __init__(self, spark: SparkSession, archive_dir: str):
        self._spark = spark
        self._tweets = Table(spark, f"{archive_dir}/tweets")
        self._unidentified = Table(spark, f"{archive_dir}/unidentified")
        self._matrix = Table(spark, f"{archive_dir}/author_terms")

    def create(self, tweets: DataFrame) -> None:
        """Write the initial snapshot. Do nothing if the archive already exists."""
        if not self._tweets.exists():
            audit_columns = {
                "received_at": lit(None).cast("timestamp_ntz"),
                "delivery_id": lit(None).cast("long"),
                "outcome": lit("kept"),
                "previous": lit(None).cast("struct<handle: string, text: string>"),
            }
            self._tweets.replace(
                tweets.select(TWEET_COLUMNS).withColumns(audit_columns)
            )

    def merge(self, feed: DataFrame) -> None:
        """Upsert each tweet's latest delivery, unless the archive has the same or a newer one.

        Deliveries without a tweet_id are quarantined in `unidentified`.
        """
        existing = self._tweets.read(matching=feed.select("tweet_id").distinct())
        updates = revisions.newer_versions(revisions.latest_deliveries(feed), existing)
        was_archived = col("previous.outcome").isin("kept", "updated")
        previous_values = struct("previous.handle", "previous.text")
        merged = updates.withColumns(
            {
                "outcome": when(was_archived, "updated").otherwise("inserted"),
                "previous": when(col("previous").isNotNull(), previous_values),
            }
        )
        quarantined = revisions.deliveries_without_id(feed)
        run_concurrently(
            self._spark,
            lambda: self._tweets.upsert(merged, ["tweet_id"]),
            lambda: self._unidentified.upsert(quarantined, ["delivery_id"]),
        )

    def tweets(self) -> DataFrame:
        """Return the current tweets with their merge outcome: kept, updated or inserted."""
        return self._tweets.read().select(*TWEET_COLUMNS, "outcome")

    def unidentified(self) -> DataFrame:
        """Return the deliveries that could not be merged because they have no tweet_id."""
        return self._unidentified.read()

    def count_terms(self, preprocessor: TextPreprocessor) -> None:
        """Write the author-term matrix for the current tweets, unless it already exists."""
        if not self._matrix.exists():
            version = self._tweets.version
            tweets = _filter_authored_tweets(
                spread(self._tweets.read(version), "tweet_id")
            )
            counts = term_counts(tweets, preprocessor, ["author"])
            self._matrix.replace(counts, preprocessor.to_dict(), version)

    def refresh_matrix(self) -> None:
        """Apply pending merges to the matrix, adding new term counts and subtracting old ones."""
        preprocessor = TextPreprocessor.from_dict(self._matrix.properties())
        for version in range(self._matrix.version + 1, self._tweets.version + 1):
            updates = spread(self._tweets.changes(version), "tweet_id")
            texts = _filter_authored_tweets(
                revisions.signed_changes(updates, ["handle", "text"])
            )
            terms = texts.select(
                "author", "sign", explode(preprocessor.terms()).alias("term")
            )
            deltas = (
                terms.groupBy(*_AUTHOR_TERM_KEY)
                .agg(F.sum("sign").alias("n"))
                .filter(col("n") != 0)
            )
            upsert_counts(self._matrix, deltas, _AUTHOR_TERM_KEY, version)

    def matrix(self, version: int | None = None) -> DataFrame:
        """Return the (author, term, n) counts as of an archive version, by default the latest."""
        return self._matrix.read(version).filter(col("n") > 0)
