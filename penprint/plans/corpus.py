"""Exploratory analyses: data profiling, corpus building, tokenization and author activity."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from penprint.functions import tokens
from penprint.functions.arrays import ngrams
from penprint.operators import corpus, profile
from penprint.operators.rank_index import RankIndex
from penprint.operators.ranking import union_with_labels
from penprint.plans import inputs
from penprint.sources.store import write_table
from penprint.sources.tables import read_table
from penprint.sources.workspace import make_unique_path

CUT_OFF_DATE = datetime.date(2016, 7, 1)
_LENGTH_COLUMNS = ["n_types", "n_tokens", "n_sentences"]


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.to_corpus(read_table(spark, data_dir, "tweets"))


def _token_table(
    spark: SparkSession, data_dir: str, items: Column, name: str
) -> DataFrame:
    return corpus.token_table(inputs.tweets(spark, data_dir), ["tweet_id"], items, name)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the column types, row counts and null counts of the raw and cleaned tweets."""
    tweets = read_table(spark, data_dir, "tweets")
    # tweet_num and doc_name are never null, so constant placeholders give the same profile.
    placeholder = lit(0).cast("long")
    documents = tweets.withColumns(
        {"tweet_num": placeholder, "doc_name": corpus.document_name(placeholder)}
    )
    tables = {
        "raw": tweets,
        "clean": corpus.clean_tweets(documents, corpus.CORPUS_KEYS),
    }
    profiles = {name: profile.profile_columns(table) for name, table in tables.items()}
    return union_with_labels("table_name", profiles)


def first_look_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build six ranked frequency tables of authors, retweeted accounts and languages."""
    one_way_columns = {
        name: [col(name)] for name in ("original_author", "handle", "lang")
    }
    tweets = read_table(spark, data_dir, "tweets")
    return profile.frequency_tables(
        tweets, one_way_columns | inputs.get_crosstab_columns()
    )


def build_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the corpus, with a document number, name and metadata for each tweet."""
    return write_table(_load_corpus(spark, data_dir), make_unique_path(spark, "corpus"))


def original_tweets_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus of original tweets, numbered after filtering out retweets."""
    originals = corpus.to_corpus(
        corpus.filter_out_retweets(read_table(spark, data_dir, "tweets"))
    )
    return originals.select("tweet_id", "tweet_num", "author", "text", "date", "hour")


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tokens, total tokens and sentences per tweet."""
    summary = corpus.with_lengths(inputs.tweets(spark, data_dir))
    return summary.select("tweet_id", "author", "date", "hour", *_LENGTH_COLUMNS)


def corpus_subset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lengths of documents after the cutoff date, keeping their full-corpus names."""
    is_after_cutoff = col("date") > CUT_OFF_DATE
    # Earlier tweets are needed for row numbering, but their text is not.
    tweets = inputs.tweets(spark, data_dir).withColumn(
        "text", when(is_after_cutoff, col("text"))
    )
    lengths = corpus.with_lengths(tweets).select(
        "tweet_id", "author", "date", *_LENGTH_COLUMNS
    )
    subset = corpus.with_document_names(lengths).filter(is_after_cutoff)
    return subset.select("tweet_id", "doc_name", "author", "date", *_LENGTH_COLUMNS)


def document_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up documents by name, by name and author, and by position range."""
    doc_num = 340
    head = range(1, 7)
    ranges = [*range(9, 13), *range(21, 25)]
    matches_name = col("doc_name") == corpus.document_name(lit(doc_num))
    tweet_num = col("tweet_num")
    lookups = {
        "name": matches_name,
        "name_in_author": matches_name & (col("author") == inputs.TARGET_AUTHOR),
        "head": tweet_num.isin(*head),
        "ranges": tweet_num.isin(*ranges),
    }
    index = RankIndex.build(read_table(spark, data_dir, "tweets"), "tweet_id")
    documents = corpus.lookup_documents(
        corpus.fetch_documents(index, [doc_num, *head, *ranges]), lookups
    )
    return documents.select(
        "lookup", "tweet_num", "doc_name", "tweet_id", "author", "text"
    )


def corpus_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the document at each decile of corpus position using a saved rank index."""
    tweets = read_table(spark, data_dir, "tweets")
    path = make_unique_path(spark, "rank-index")
    RankIndex.build(tweets, "tweet_id").save(path)
    index = RankIndex.load(tweets, path)
    ranks = {
        percent: 1 + (index.n_rows - 1) * percent // 100
        for percent in range(0, 101, 10)
    }
    lookups = {percent: col("tweet_num") == rank for percent, rank in ranks.items()}
    documents = corpus.lookup_documents(
        corpus.fetch_documents(index, ranks.values()), lookups
    )
    return documents.selectExpr(
        "lookup AS percent", "tweet_num", "tweet_id", "author", "date", "text"
    )


def tokens_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, preserving case, punctuation, URLs, hashtags and mentions."""
    return _token_table(spark, data_dir, tokens.full_tokens("text"), "token")


def tokens_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lowercased word."""
    return _token_table(spark, data_dir, tokens.plain_words("text"), "word")


def tokens_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per model token, keeping hashtags and mentions but not URLs or punctuation."""
    return _token_table(spark, data_dir, tokens.tweet_words("text"), "word")


def token_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token bigram."""
    return _token_table(spark, data_dir, ngrams(tokens.full_tokens("text")), "bigram")


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sentence, with its original and lowercased text."""
    sentences = _token_table(spark, data_dir, tokens.sentences("text"), "sentence")
    return sentences.withColumn("sentence_lower", tokens.lower_case("sentence"))


def distinct_counts_per_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sentences and words in each non-blank tweet."""
    counts = corpus.with_distinct_counts(inputs.tweets(spark, data_dir))
    return counts.select("tweet_id", "n_sentences", "n_words")


def activity_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tweet counts and average lengths by author and date."""
    return corpus.activity(inputs.tweets(spark, data_dir), ["author", "date"])


def activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tweet counts and average lengths by author and hour of day."""
    return corpus.activity(inputs.tweets(spark, data_dir), ["author", "hour"])


def distinct_length_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the per-tweet distinct sentence and word counts by author and date."""
    return corpus.distinct_lengths(inputs.tweets(spark, data_dir), ["author", "date"])
