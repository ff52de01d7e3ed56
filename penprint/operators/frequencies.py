"""Term frequencies and input tables for word clouds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, explode, inline, struct, when

from penprint.functions.arrays import count_terms
from penprint.functions.preparation import TextPreprocessor
from penprint.operators.numbering import number_rows
from penprint.operators.ranking import top_per_group, top_rows
from penprint.operators.term_table import TermTable
from penprint.sources.workspace import materialize

_MIN_WEIGHT = 1e-12


def by_frequency() -> list[Column]:
    """Return the sort order for term rankings: descending count, with ties broken by code point."""
    return [desc("n"), asc("term")]


def term_counts(
    documents: DataFrame, preprocessor: TextPreprocessor, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each term's occurrences `n`, overall or per group, using map-side aggregation."""
    terms = documents.select(*group_cols, explode(preprocessor.terms()).alias("term"))
    return terms.groupBy(*group_cols, "term").agg(count("*").alias("n"))


def term_and_document_counts(
    documents: DataFrame, preprocessor: TextPreprocessor, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `term_counts` and document frequency (n_documents) in a single shuffle."""
    cells = documents.select(*group_cols, inline(count_terms(preprocessor.terms())))
    return cells.groupBy(*group_cols, "term").agg(
        F.sum("n").alias("n"), count("*").alias("n_documents")
    )


def term_totals(cells: DataFrame) -> DataFrame:
    """Sum each term's count `n` over all rows of a matrix."""
    return cells.groupBy("term").agg(F.sum("n").alias("n"))


def remove_stop_words(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose `term` matches a `word` in `stop_words`, which can be any size."""
    return terms.join(stop_words, terms["term"] == stop_words["word"], "left_anti")


def top_terms(counts: DataFrame, k: int) -> DataFrame:
    """Return the `k` most frequent terms with their rank."""
    return top_rows(counts, by_frequency(), k)


def rank_terms(counts: DataFrame) -> DataFrame:
    """Rank all terms by frequency."""
    return number_rows(counts, by_frequency(), "rank")


def with_relative_size(counts: DataFrame) -> DataFrame:
    """Add rel_size, the count divided by the maximum count, for sizing terms in a word cloud."""
    return counts.withColumn("rel_size", col("n") / counts.agg(F.max("n")).scalar())


def top_terms_per_group(counts: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return each group's `k` most frequent terms with their `share` of the group total."""
    counts = materialize(counts)
    group_totals = counts.groupBy(group_col).agg(F.sum("n").alias("_size"))
    top_k = top_per_group(counts, [group_col], by_frequency(), k)
    return (
        top_k.join(group_totals, group_col)
        .withColumn("share", col("n") / col("_size"))
        .drop("_size")
    )


def overrepresented_terms(
    counts: DataFrame, group_col: str, min_count: int
) -> DataFrame:
    """Assign each frequent term to the group that uses it at the highest rate.

    Rates are relative to the group's total count of frequent terms. `weight` is the highest rate
    minus the mean rate across all groups, and sets the term's size in a comparison cloud.
    """
    counts = materialize(counts)
    frequent_terms = materialize(term_totals(counts).filter(col("n") >= min_count))
    frequent_counts = TermTable(frequent_terms).restrict(counts)
    group_totals = materialize(
        frequent_counts.groupBy(group_col).agg(F.sum("n").alias("_size"))
    )
    rates = frequent_counts.join(group_totals, group_col).withColumn(
        "rate", col("n") / col("_size")
    )
    term_stats = rates.groupBy("term").agg(
        F.min(struct(-col("rate"), group_col, "n", "rate")).alias("leader"),
        F.sum("n").alias("n_total"),
        F.sum("rate").alias("rate_sum"),
    )
    excess_rate = (
        col("leader.rate") - col("rate_sum") / group_totals.agg(count("*")).scalar()
    )
    weight = when(excess_rate < _MIN_WEIGHT, 0.0).otherwise(excess_rate).alias("weight")
    return term_stats.select(
        "term", f"leader.{group_col}", "leader.n", "n_total", "leader.rate", weight
    )
