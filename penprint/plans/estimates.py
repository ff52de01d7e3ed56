"""Low-cost approximations of vocabulary sizes, frequent bigrams and tweet length quantiles."""

from pyspark.sql import DataFrame, SparkSession

from penprint.functions.preparation import TextPreprocessor
from penprint.operators import sketches
from penprint.plans import inputs

LENGTH_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def approx_vocabulary_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's tweet count, word count and approximate distinct word count."""
    tweets = inputs.tweets(spark, data_dir)
    sizes = sketches.vocabulary_sizes(
        tweets, TextPreprocessor.tweet_words(), ["author"]
    )
    return sizes.toDF("author", "n_tweets", "n_words", "approx_distinct_words")


def approx_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training and test vocabulary sizes and overlap, for sizing feature matrices."""
    documents = inputs.load_train_test_tweets(spark, data_dir)
    return sketches.vocabulary_overlap(documents, TextPreprocessor.tweet_words())


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams with a frequency of at least 1 in 5,000 without counting the rare ones."""
    tweets = inputs.tweets(spark, data_dir)
    return sketches.frequent_terms(tweets, TextPreprocessor.bigrams(), one_in=5_000)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each author's tweet length quantiles, which are robust to very long outliers."""
    tweets = inputs.tweets(spark, data_dir)
    quantiles = sketches.length_quantiles(tweets, ["author"], LENGTH_QUANTILES)
    return quantiles.withColumnRenamed("n_documents", "n_tweets")
