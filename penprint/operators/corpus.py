"""Build a corpus of named documents from raw tweets and compute document length statistics."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    lit,
    map_from_arrays,
    posexplode,
    size,
    try_divide,
    when,
)

from penprint.functions import tokens
from penprint.functions.arrays import literal_array
from penprint.functions.times import parse_posting_date, parse_posting_hour
from penprint.operators.numbering import number_by_key, running_totals
from penprint.operators.rank_index import RankIndex

CORPUS_KEYS = ["tweet_id", "tweet_num", "doc_name"]
CLEAN_COLUMNS = [
    "author",
    "text",
    "retweet_count",
    "favorite_count",
    "source_url",
    "date",
    "hour",
]
DOCUMENT_PREFIX = "text"
# Join each file's records in blocks of this size so that a large file does not become a hot key.
RECORDS_PER_BLOCK = 100_000


def clean_tweets(
    tweets: DataFrame, key_cols: Sequence[str] = ("tweet_id",)
) -> DataFrame:
    """Select `key_cols` and the analysis columns, splitting the time into date and hour."""
    parsed = tweets.withColumns(
        {"date": parse_posting_date("time"), "hour": parse_posting_hour("time")}
    )
    return parsed.withColumnRenamed("handle", "author").select(
        *key_cols, *CLEAN_COLUMNS
    )


def filter_out_retweets(tweets: DataFrame) -> DataFrame:
    """Drop retweets and rows where is_retweet is null."""
    return tweets.filter(~col("is_retweet"))


def document_name(number: Column) -> Column:
    """Format a document number as a name, such as text340."""
    return concat(lit(DOCUMENT_PREFIX), number.cast("string"))


def with_document_names(tweets: DataFrame) -> DataFrame:
    """Add a gapless tweet_num ordered by tweet_id, and a doc_name. Triggers a shuffle."""
    numbered = number_by_key(tweets, "tweet_id", "tweet_num")
    return numbered.withColumn("doc_name", document_name(col("tweet_num")))


def to_corpus(tweets: DataFrame) -> DataFrame:
    """Return the cleaned tweets with tweet_num and doc_name added."""
    return clean_tweets(with_document_names(tweets), CORPUS_KEYS)


def fetch_documents(index: RankIndex, tweet_nums: Collection[int]) -> DataFrame:
    """Return the `to_corpus` rows for `tweet_nums`, using a rank index on tweet_id.

    The index resolves the numbers to ids, which filter the scan. No rows are sorted or shuffled.
    """
    tweets = index.rows
    rank_by_id = {key: rank for rank, key in index.select(tweet_nums).items()}
    ids = literal_array(rank_by_id, "long")
    ranks = literal_array(rank_by_id.values(), "long")
    tweet_num = map_from_arrays(ids, ranks)[col("tweet_id")]
    selected = tweets.filter(col("tweet_id").isin(*rank_by_id))
    documents = selected.withColumns(
        {"tweet_num": tweet_num, "doc_name": document_name(tweet_num)}
    )
    return clean_tweets(documents, CORPUS_KEYS)


def number_records(records: DataFrame) -> DataFrame:
    """Add a gapless tweet_num to CSV export records, ordered by file and then by record number.

    Files are ordered by file_id (nulls last) and then by name.
    """
    record_index = col("record_num") - 1
    with_blocks = records.withColumn("block", floor(record_index / RECORDS_PER_BLOCK))
    block_sizes = with_blocks.groupBy("file_id", "file_name", "block").agg(
        count("*").alias("n")
    )
    order = [asc_nulls_last("file_id"), "file_name", "block"]
    block_ends = running_totals(block_sizes, order, {"end": col("n")})
    block_starts = block_ends.selectExpr(
        "file_name", "block", "end - n + 1 AS tweet_num"
    )
    joined = with_blocks.join(block_starts, ["file_name", "block"]).drop("block")
    return joined.withColumn(
        "tweet_num", col("tweet_num") + record_index % RECORDS_PER_BLOCK
    )


def lookup_documents(
    corpus: DataFrame, conditions: Mapping[str | int, Column]
) -> DataFrame:
    """Evaluate named lookups in one pass, returning one row per `lookup` and matching document."""
    matches = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    return corpus.select(explode(matches).alias("lookup"), "*")


def token_table(
    documents: DataFrame, passthrough_cols: Sequence[str], items: Column, name: str
) -> DataFrame:
    """Explode the array `items` into column `name`, with `passthrough_cols` and a 1-based pos."""
    exploded = documents.select(*passthrough_cols, posexplode(items).alias("pos", name))
    return exploded.withColumn("pos", col("pos") + 1)


def with_lengths(documents: DataFrame) -> DataFrame:
    """Add each text's n_types (distinct tokens), n_tokens and n_sentences."""
    length_cols = {
        "n_types": size(array_distinct("_tokens")),
        "n_tokens": size("_tokens"),
        "n_sentences": size(tokens.sentences("text")),
    }
    tokenized = documents.withColumn("_tokens", tokens.full_tokens("text"))
    return tokenized.withColumns(length_cols).drop("_tokens")


def with_distinct_counts(documents: DataFrame) -> DataFrame:
    """Drop blank documents and add distinct sentence and word counts (n_sentences, n_words)."""
    sentences = tokens.sentences(tokens.lower_case("text"))
    return documents.filter(tokens.has_tokens(col("text"))).withColumns(
        {
            "n_sentences": size(array_distinct(sentences)),
            "n_words": size(array_distinct(tokens.plain_words("text"))),
        }
    )


def activity(documents: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the document count and the average token and sentence counts per group."""
    return (
        with_lengths(documents)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("no_tweets"),
            avg("n_tokens").alias("avg_words"),
            avg("n_sentences").alias("avg_sentences"),
        )
    )


def distinct_lengths(documents: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Average the distinct sentence and word counts per group, excluding zero counts."""
    return (
        with_distinct_counts(documents)
        .groupBy(*group_cols)
        .agg(
            avg("n_sentences").alias("avg_sentences"),
            try_divide(F.sum("n_words"), count_if(col("n_words") > 0)).alias(
                "avg_words"
            ),
        )
    )
