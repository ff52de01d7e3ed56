"""Shared inputs and configuration for the analyses."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, nvl, struct, when

from penprint.functions.arrays import literal_array
from penprint.functions.preparation import TextPreprocessor
from penprint.jobs.training import label_and_split, train_bayes
from penprint.models.bayes import NaiveBayes
from penprint.models.features import EmptyClassError, WordFeatures
from penprint.models.multiclass import MulticlassBayes, most_frequent_values
from penprint.operators.corpus import clean_tweets
from penprint.sources.exports import unpack_exports
from penprint.sources.tables import read_table, spread, collect_stop_words
from penprint.sources.workspace import make_unique_path

# The classifiers' positive class, and the author highlighted in word clouds.
TARGET_AUTHOR = "BrixVantorel"
HIGHLIGHTED_AUTHOR = "OssaKelmiro"
EXTRA_STOP_WORDS_FOR_STEMS = ("will",)
N_TOP_AUTHORS = 10

Analysis = Callable[[SparkSession, str], DataFrame]


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the tweets, partitioned so that tokenization uses all cores."""
    return clean_tweets(spread(read_table(spark, data_dir, "tweets"), "tweet_id"))


def load_authored_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned tweets with a non-null author."""
    return tweets(spark, data_dir).filter(col("author").isNotNull())


def load_train_test_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tweets with a non-null author and add `label` and `is_train` columns."""
    return label_and_split(read_table(spark, data_dir, "tweets"), TARGET_AUTHOR)


def get_crosstab_columns() -> dict[str, list[Column]]:
    """Return the raw tweet column pairs to cross-tabulate in the exploratory report."""
    handle = col("handle")
    is_retweet = col("is_retweet")
    return {
        "handle_by_retweet": [handle, is_retweet],
        "handle_by_lang": [handle, col("lang")],
        "retweet_by_missing_author": [is_retweet, col("original_author").isNull()],
    }


def new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the texts of unknown authorship, dropping duplicate rows."""
    return spread(read_table(spark, data_dir, "new_texts").distinct(), "text_id")


def stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Load the English stop words."""
    return collect_stop_words(read_table(spark, data_dir, "stop_words"))


def build_clean_term_config(spark: SparkSession, data_dir: str) -> TextPreprocessor:
    """Build a preprocessor that removes URLs, punctuation and English stop words."""
    return TextPreprocessor.clean(stop_words(spark, data_dir))


def build_stemmed_term_config(spark: SparkSession, data_dir: str) -> TextPreprocessor:
    """Build a preprocessor for stemmed unigrams and bigrams, excluding English stop words."""
    return TextPreprocessor.stemmed(
        stop_words(spark, data_dir) + EXTRA_STOP_WORDS_FOR_STEMS
    )


def build_model_word_config(spark: SparkSession, data_dir: str) -> TextPreprocessor:
    """Build a preprocessor that tokenizes tweets into words and removes English stop words."""
    return TextPreprocessor.tweet_words(stop_words(spark, data_dir))


def fit_author_model(
    spark: SparkSession, data_dir: str
) -> tuple[NaiveBayes, DataFrame]:
    """Fit Naive Bayes for the target author and return it with the training and test tweets."""
    documents = load_train_test_tweets(spark, data_dir)
    return (
        NaiveBayes.fit(
            documents.filter("is_train"), build_clean_term_config(spark, data_dir)
        ),
        documents,
    )


def fit_and_save_author_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> str:
    """Fit Naive Bayes for the target author, save the model and return its path."""
    return train_bayes(
        load_train_test_tweets(spark, data_dir), stop_words(spark, data_dir), output_dir
    )


def fit_top_authors_model(
    spark: SparkSession, data_dir: str
) -> tuple[MulticlassBayes, DataFrame]:
    """Fit a model of the most active authors and return it with the training and test tweets.

    Labels are (number, author) structs ranked from 1 by tweet count; other authors get (0, null).
    """
    tweets = load_train_test_tweets(spark, data_dir)
    top_authors = most_frequent_values(
        tweets.filter("is_train"), "handle", N_TOP_AUTHORS
    )

    def encode_label(handle: Column) -> Column:
        rank = nvl(array_position(literal_array(top_authors, "string"), handle), lit(0))
        author = when(rank > 0, handle).alias("author")
        return struct(rank.cast("int").alias("number"), author)

    documents = tweets.withColumn("label", encode_label(col("handle")))
    null_string = expr("string(NULL)")
    # A row with null text ensures the "other authors" class exists even if it has no tweets.
    placeholder_df = spark.range(1, numPartitions=1).select(
        encode_label(null_string), null_string
    )
    train_df = (
        documents.filter("is_train").select("label", "text").union(placeholder_df)
    )
    return (
        MulticlassBayes.fit(train_df, build_clean_term_config(spark, data_dir)),
        documents,
    )


def build_word_features(spark: SparkSession, data_dir: str) -> WordFeatures:
    """Vectorize the tweets using the vocabulary shared by the training and test sets."""
    return WordFeatures(
        load_train_test_tweets(spark, data_dir),
        "tweet_id",
        build_model_word_config(spark, data_dir),
    )


def create_export_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the stored exports as CSV files into a new directory and return its path."""
    export_dir = make_unique_path(spark, "exports")
    unpack_exports(read_table(spark, data_dir, "tweet_files"), export_dir)
    return export_dir


def empty_on_missing_class(schema: str) -> Callable[[Analysis], Analysis]:
    """Decorate an analysis to return an empty DataFrame when a class has no training tweets."""

    def decorator(analysis: Analysis) -> Analysis:
        @wraps(analysis)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return analysis(spark, data_dir)
            except EmptyClassError:
                return spark.createDataFrame([], schema)

        return wrapper

    return decorator
