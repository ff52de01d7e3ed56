"""Maintain tables that track the latest version of every tweet in a feed.

Late deliveries are never dropped, so there is no watermark. The versions seen so far are persisted
in a table. Each batch records the tweets it changed along with their previous values, which is
enough to update counts incrementally.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from penprint.jobs.archive import upsert_counts
from penprint.models.bayes import NaiveBayes, count_terms_by_class
from penprint.models.saved import load_model
from penprint.operators import revisions
from penprint.operators.corpus import clean_tweets, with_lengths
from penprint.operators.key_set import KeySet
from penprint.session import run_concurrently
from penprint.sources.store import Table
from penprint.streaming.batches import run_batches

_VERSION_KEY = ["tweet_id", "delivery_id", "received_at"]
_AUTHOR_DATE_KEY = ["author", "date"]


def _filter_newer_versions(table: Table, incoming: DataFrame) -> DataFrame:
    tweet_ids = incoming.select("tweet_id")
    existing = table.read(matching=tweet_ids) if table.exists() else incoming.limit(0)
    return revisions.newer_versions(incoming, existing)


def _upsert_versions(table: Table, incoming: DataFrame, batch_id: int) -> DataFrame:
    """Upsert a batch's newer versions, and return the new and replaced rows as signed deltas."""
    table.upsert(_filter_newer_versions(table, incoming), ["tweet_id"], batch_id)
    value_columns = [name for name in incoming.columns if name not in _VERSION_KEY]
    return revisions.signed_changes(table.changes(batch_id), value_columns)


def track_latest_tweets(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert the latest cleaned version of each tweet into `tweets`.

    Deliveries without a tweet_id are quarantined in `unidentified`.
    """
    spark = feed.sparkSession
    tweets_table = Table(spark, f"{output_dir}/tweets")
    quarantine_table = Table(spark, f"{output_dir}/unidentified")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = clean_tweets(revisions.latest_deliveries(batch), _VERSION_KEY)
        updates = _filter_newer_versions(tweets_table, incoming).drop("previous")
        quarantined = revisions.deliveries_without_id(batch)
        run_concurrently(
            spark,
            lambda: tweets_table.upsert(updates, ["tweet_id"], batch_id),
            lambda: quarantine_table.upsert(quarantined, ["delivery_id"], batch_id),
        )

    run_batches(feed, output_dir, upsert_batch, interval)
    return tweets_table.read()


def track_activity(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain each author's daily tweet count and average tweet length in `activity`."""
    lengths_table = Table(feed.sparkSession, f"{output_dir}/tweet_lengths")
    activity_table = Table(feed.sparkSession, f"{output_dir}/activity")
    averages = {
        "avg_words": try_divide("n_tokens", "no_tweets"),
        "avg_sentences": try_divide("n_sentences", "no_tweets"),
    }

    def update_activity(batch: DataFrame, batch_id: int) -> None:
        tweets = with_lengths(
            clean_tweets(revisions.latest_deliveries(batch), _VERSION_KEY)
        )
        incoming = tweets.select(
            *_VERSION_KEY, *_AUTHOR_DATE_KEY, "n_tokens", "n_sentences"
        )
        deltas = _upsert_versions(lengths_table, incoming, batch_id).selectExpr(
            *_AUTHOR_DATE_KEY,
            "sign AS no_tweets",
            "sign * n_tokens AS n_tokens",
            "sign * n_sentences AS n_sentences",
        )
        changed_keys = deltas.select(_AUTHOR_DATE_KEY).distinct()
        existing = (
            activity_table.read(matching=changed_keys)
            if activity_table.exists()
            else deltas.limit(0)
        )
        totals = revisions.apply_count_deltas(existing, deltas, _AUTHOR_DATE_KEY)
        activity_table.upsert(totals.withColumns(averages), _AUTHOR_DATE_KEY, batch_id)

    run_batches(feed, output_dir, update_activity, interval)
    return (
        activity_table.read()
        .filter(col("no_tweets") > 0)
        .select(*_AUTHOR_DATE_KEY, "no_tweets", *averages)
    )


def keep_learning(
    feed: DataFrame,
    model_path: str,
    known_tweets: DataFrame,
    target: str,
    output_dir: str,
    interval: str | None = None,
) -> NaiveBayes:
    """Copy a saved Naive Bayes model to `model`, and train it incrementally on each micro-batch.

    Tweets in `known_tweets` are skipped: they were already used for training, or are held out.
    """
    spark = feed.sparkSession
    output_path = f"{output_dir}/model"
    counts_table = Table(spark, output_path)
    training_table = Table(spark, f"{output_dir}/learned_tweets")
    initial_model = load_model(
        spark, output_path if counts_table.exists() else model_path
    )
    if not isinstance(initial_model, NaiveBayes):
        raise ValueError(f"the model at {model_path} is not a Naive Bayes model")
    if not counts_table.exists():
        initial_model.save(output_path)

    def train_on_batch(batch: DataFrame, batch_id: int) -> None:
        excluded_tweets = KeySet(batch.select("tweet_id").distinct()).keep(known_tweets)
        tweets = revisions.latest_deliveries(batch).join(
            excluded_tweets, "tweet_id", "left_anti"
        )
        incoming = tweets.select(
            *_VERSION_KEY, (col("handle") == target).alias("label"), "text"
        )
        signed_changes = _upsert_versions(training_table, incoming, batch_id)
        deltas = count_terms_by_class(signed_changes, initial_model.preparation)
        upsert_counts(
            counts_table,
            deltas.filter("n_true != 0 OR n_false != 0"),
            ["term"],
            batch_id + 1,
        )

    run_batches(feed, output_dir, train_on_batch, interval)
    return load_model(spark, output_path)
