"""Streaming jobs backfilled from the stored tables. Each returns its final output table."""

from pyspark.sql import DataFrame, SparkSession

from penprint.plans import inputs
from penprint.sources.tables import read_table
from penprint.sources.workspace import make_unique_path
from penprint.streaming import current, ingest, monitors
from penprint.streaming.batches import compute_batch_size, replay_as_stream


def _replay_table(
    spark: SparkSession, data_dir: str, table: str = "tweet_feed"
) -> DataFrame:
    return replay_as_stream(spark, data_dir, table, make_unique_path(spark, "inbox"))


def stream_load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports from a directory in micro-batches and return the cleaned table."""
    files_per_batch = compute_batch_size(
        read_table(spark, data_dir, "tweet_files").count()
    )
    export_dir = inputs.create_export_folder(spark, data_dir)
    tweets = ingest.load_arriving_exports(
        spark, export_dir, make_unique_path(spark, "live-load"), files_per_batch
    )
    return tweets.drop("file_name")


def stream_latest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each tweet in the feed."""
    return current.track_latest_tweets(
        _replay_table(spark, data_dir), make_unique_path(spark, "live-tweets")
    )


def stream_activity_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tweet counts and lengths by author and date, using each tweet's latest version."""
    return current.track_activity(
        _replay_table(spark, data_dir), make_unique_path(spark, "live-activity")
    )


def stream_keyword_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated watchlist keyword matches in the feed, with their context."""
    watchlist = read_table(spark, data_dir, "keyword_patterns")
    output_dir = make_unique_path(spark, "alerts")
    return monitors.report_keywords(
        _replay_table(spark, data_dir), watchlist, output_dir
    )


def stream_daily_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cleaned terms per day, counting late-arriving tweets by event date."""
    tweets = _replay_table(spark, data_dir, "tweets")
    preprocessor = inputs.build_clean_term_config(spark, data_dir)
    return monitors.track_daily_terms(
        tweets, preprocessor, make_unique_path(spark, "live-terms"), k=20
    )


def stream_score_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed delivery with the saved Naive Bayes model."""
    output_dir = make_unique_path(spark, "live-scores")
    model_path = inputs.fit_and_save_author_model(spark, data_dir, output_dir)
    return monitors.score_feed(
        _replay_table(spark, data_dir), model_path, inputs.TARGET_AUTHOR, output_dir
    )


def stream_update_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally train Naive Bayes on the feed's new tweets and return its likelihoods."""
    output_dir = make_unique_path(spark, "live-model")
    model = current.keep_learning(
        _replay_table(spark, data_dir),
        inputs.fit_and_save_author_model(spark, data_dir, output_dir),
        read_table(spark, data_dir, "tweets").select("tweet_id"),
        inputs.TARGET_AUTHOR,
        output_dir,
    )
    return model.likelihoods()
