"""Term analysis of the tweet archive: keywords in context, term frequencies and word clouds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, size, trunc, when

from penprint.functions.preparation import TextPreprocessor
from penprint.functions.tokens import plain_words
from penprint.operators import concordance, frequencies
from penprint.operators.corpus import token_table
from penprint.operators.ranking import union_with_labels, top_per_group, top_rows
from penprint.plans import inputs
from penprint.sources.tables import read_table
from penprint.sources.workspace import materialize

# Concordance search keywords, and the host shared by all shortened URLs.
EXACT_KEYWORDS = ("terror", "thank")
WILDCARD_KEYWORDS = ("immigrant*", "famil*")
LINK_HOST = "t.example"


def _find_keyword_matches(
    spark: SparkSession, data_dir: str, keywords: Sequence[str]
) -> DataFrame:
    tweets = inputs.tweets(spark, data_dir).select("tweet_id", "text")
    return concordance.keywords_in_context(tweets, keywords)


def _remove_stop_words(
    spark: SparkSession, data_dir: str, terms: DataFrame
) -> DataFrame:
    stop_words = read_table(spark, data_dir, "stop_words").filter(
        col("lexicon") == "english"
    )
    return frequencies.remove_stop_words(terms, stop_words)


def _count_words(
    spark: SparkSession, data_dir: str, groups: Sequence[str] = ()
) -> DataFrame:
    counts = frequencies.term_counts(
        inputs.tweets(spark, data_dir), TextPreprocessor("words"), groups
    )
    return _remove_stop_words(spark, data_dir, counts)


def kwic_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exact keyword match with five tokens of context on each side."""
    return _find_keyword_matches(spark, data_dir, EXACT_KEYWORDS)


def kwic_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every wildcard keyword match with five tokens of context on each side."""
    return _find_keyword_matches(spark, data_dir, WILDCARD_KEYWORDS)


def keyword_context_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent clean terms in each keyword's context windows."""
    hits = _find_keyword_matches(spark, data_dir, EXACT_KEYWORDS + WILDCARD_KEYWORDS)
    top_terms = concordance.context_terms(
        hits, inputs.build_clean_term_config(spark, data_dir), k=20
    )
    return top_terms.select("keyword", "rank", "term", "n", "n_before", "n_after")


def watchlist_hits_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, distinct tweets and distinct word forms per watchlist pattern and author."""
    tweets = inputs.tweets(spark, data_dir).select("tweet_id", "author", "text")
    hits = concordance.Watchlist(read_table(spark, data_dir, "keyword_patterns")).find(
        tweets
    )
    counts = concordance.count_hits(hits, ["pattern_id", "author"], "tweet_id")
    return counts.withColumnRenamed("n_documents", "n_tweets")


def hashtag_echoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens (tags, handles or words) containing each hashtag's text as a substring."""
    tweets = inputs.tweets(spark, data_dir).select("tweet_id", "text")
    terms = frequencies.term_counts(tweets, TextPreprocessor.raw())
    tags = terms.filter("term LIKE '#%' AND term != '#'").selectExpr(
        "term AS tag", "n AS n_uses"
    )
    watchlist = concordance.Watchlist(
        tags.selectExpr("*", "'*' || substr(tag, 2) || '*' keyword")
    )
    hit_counts = concordance.count_hits(
        watchlist.find(tweets), tags.columns, "tweet_id"
    )
    return hit_counts.withColumnRenamed("n_documents", "n_tweets")


def top_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent raw terms and the 20 most frequent clean terms."""
    raw_counts = materialize(
        frequencies.term_counts(inputs.tweets(spark, data_dir), TextPreprocessor.raw())
    )
    clean_counts = raw_counts.filter(
        size(inputs.build_clean_term_config(spark, data_dir).terms("term")) > 0
    )
    rankings = {
        "raw": frequencies.top_terms(raw_counts, 50),
        "clean": frequencies.top_terms(clean_counts, 20),
    }
    return union_with_labels("matrix", rankings).select("matrix", "rank", "term", "n")


def content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word with its tweet's author, date and hour, excluding stop words."""
    tweet_columns = ["tweet_id", "author", "date", "hour"]
    words = plain_words("text")
    tokens = token_table(inputs.tweets(spark, data_dir), tweet_columns, words, "term")
    return _remove_stop_words(spark, data_dir, tokens).withColumnRenamed("term", "word")


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, excluding stop words and the link host."""
    counts = _count_words(spark, data_dir).filter(col("term") != LINK_HOST)
    return frequencies.rank_terms(counts).withColumnRenamed("term", "word")


def word_counts_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word per author, excluding stop words."""
    return _count_words(spark, data_dir, ["author"]).withColumnRenamed("term", "word")


def top_terms_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top 20 clean terms with their share of the author's total count."""
    tweets = inputs.load_authored_tweets(spark, data_dir)
    clean_config = inputs.build_clean_term_config(spark, data_dir)
    counts = frequencies.term_counts(tweets, clean_config, ["author"])
    top_terms = frequencies.top_terms_per_group(counts, "author", k=20)
    return top_terms.select("author", "rank", "term", "n", "share")


def top_bigrams_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent bigrams of clean terms per month."""
    bigram_config = inputs.build_clean_term_config(spark, data_dir).with_ngrams(2)
    tweets = inputs.tweets(spark, data_dir).select(
        trunc("date", "month").alias("month"), "text"
    )
    counts = frequencies.term_and_document_counts(
        tweets.dropna(), bigram_config, ["month"]
    )
    top_bigrams = top_per_group(counts, ["month"], frequencies.by_frequency(), k=20)
    return top_bigrams.select(
        "month", "rank", "term", "n", "n_documents"
    ).withColumnsRenamed({"term": "bigram", "n_documents": "n_tweets"})


def cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean terms that occur at least 40 times, sized for a word cloud."""
    tweets = inputs.tweets(spark, data_dir)
    clean_config = inputs.build_clean_term_config(spark, data_dir)
    ranked_terms = frequencies.rank_terms(
        frequencies.term_counts(tweets, clean_config).filter(col("n") >= 40)
    )
    return frequencies.with_relative_size(ranked_terms).select(
        "term", "n", "rel_size", "rank"
    )


def cloud_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words, sized for a word cloud."""
    top_words = materialize(frequencies.top_terms(_count_words(spark, data_dir), k=100))
    sized_words = frequencies.with_relative_size(top_words)
    return sized_words.select(col("term").alias("word"), "n", "rel_size", "rank")


def cloud_words_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent (author, word) pairs, coloured by author."""
    sort_order = [desc("n"), asc_nulls_last("author"), "word"]
    top_pairs = top_rows(word_counts_by_author(spark, data_dir), sort_order, k=100)
    is_highlighted = col("author") == inputs.HIGHLIGHTED_AUTHOR
    colour = when(is_highlighted, "blue").when(~is_highlighted, "red")
    return top_pairs.select("rank", "author", "word", "n", colour.alias("colour"))


def comparison_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the author with the highest usage rate for each clean term with 50+ occurrences."""
    tweets = inputs.load_authored_tweets(spark, data_dir)
    clean_config = inputs.build_clean_term_config(spark, data_dir)
    counts = frequencies.term_counts(tweets, clean_config, ["author"])
    return frequencies.overrepresented_terms(counts, "author", min_count=50)
