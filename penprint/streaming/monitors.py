"""Streaming tweet monitors: keyword alerts, author scoring and daily top terms.

Late rows are always processed, so these jobs use no watermark and their state is unbounded.
The state is stored in RocksDB and holds only digests and counts, never the text itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from penprint.functions.preparation import TextPreprocessor
from penprint.functions.times import parse_posting_date
from penprint.models.saved import load_model
from penprint.operators.concordance import Watchlist
from penprint.operators.frequencies import by_frequency, term_counts
from penprint.operators.ranking import top_per_group
from penprint.sources.store import Table
from penprint.streaming.batches import (
    deduplicate_stream,
    run_batches,
    run_stateful_batches,
)


def report_keywords(
    feed: DataFrame, watchlist: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Append deduplicated matches of each (pattern_id, keyword) to `keyword_contexts`.

    A watchlist too large to broadcast can only be matched per micro-batch. In that case, matches
    are deduplicated against the output table instead of the streaming state.
    """
    matches_table = Table(feed.sparkSession, f"{output_dir}/keyword_contexts")
    keywords = Watchlist(watchlist)
    texts = feed.select("tweet_id", "text").dropna()
    output_columns = ["pattern_id", "tweet_id", "pos", "pre", "hit", "post"]
    if keywords.is_broadcast:
        deduped = deduplicate_stream(
            keywords.find(texts).select(output_columns), output_columns
        )
        return run_stateful_batches(
            deduped, output_dir, matches_table, matches_table.append, interval
        )

    def append_new_matches(batch: DataFrame, batch_id: int) -> None:
        matches = keywords.find(batch).select(output_columns).distinct()
        if matches_table.exists():
            matches = matches.subtract(
                matches_table.read(matching=batch.select("tweet_id").distinct())
            )
        matches_table.append(matches, batch_id)

    run_batches(texts, output_dir, append_new_matches, interval)
    return matches_table.read()


def score_feed(
    feed: DataFrame,
    model_path: str,
    target: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Append a saved model's prediction per delivery to `scores`, with the true label if known."""
    model = load_model(feed.sparkSession, model_path)
    scores_table = Table(feed.sparkSession, f"{output_dir}/scores")
    actual_label = (col("handle") == target).alias("actual_label")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        is_correct = (col("predict_label") == col("actual_label")).alias("is_correct")
        predictions = model.predict(batch).select(
            "delivery_id",
            "tweet_id",
            "predict_label",
            "p_true",
            "actual_label",
            is_correct,
        )
        scores_table.append(predictions, batch_id)

    deliveries = feed.select("delivery_id", "tweet_id", actual_label, "text")
    deliveries = deduplicate_stream(deliveries, ["delivery_id"])
    return run_stateful_batches(
        deliveries, output_dir, scores_table, score_batch, interval
    )


def track_daily_terms(
    tweets: DataFrame,
    preparation: TextPreprocessor,
    output_dir: str,
    k: int = 20,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally maintain `daily_terms`, the `k` most frequent terms per posting date.

    Counts never decrease, so a term can only enter a date's top `k` in a batch that updates its
    count. The new ranking is therefore computed from the previous ranking and the updated counts,
    and only the dates affected by the batch are read and written.
    """
    ranking_table = Table(tweets.sparkSession, f"{output_dir}/daily_terms")

    def upsert_top_terms(counts: DataFrame, batch_id: int) -> None:
        if ranking_table.exists():
            previous_top = ranking_table.read(
                matching=counts.select("date").distinct()
            ).drop("rank")
            counts = (
                counts.unionByName(previous_top)
                .groupBy("date", "term")
                .agg(F.max("n").alias("n"))
            )
        top_terms = top_per_group(counts, ["date"], by_frequency(), k)
        ranking_table.upsert(
            top_terms.select("date", "rank", "term", "n"), ["date", "rank"], batch_id
        )

    dated_tweets = tweets.select(
        parse_posting_date("time").alias("date"), "text"
    ).dropna()
    running_counts = term_counts(dated_tweets, preparation, ["date"])
    return run_stateful_batches(
        running_counts, output_dir, ranking_table, upsert_top_terms, interval
    )
