"""Approximate corpus statistics using fixed-size, mergeable sketches to avoid shuffling terms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode_outer,
    size,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from penprint.functions.preparation import TextPreprocessor
from penprint.functions.tokens import full_tokens

# A theta sketch with 2^14 entries is exact up to that many terms; beyond that, its standard error
# is 0.8%. Overlaps are differences of estimates, so they use a larger sketch.
_SKETCH_BITS = 14
_OVERLAP_SKETCH_BITS = 16
_QUANTILE_ACCURACY = 1_000
_TRACKED_PER_SHARE = 10
_MERGE_GROUPS = 256


def _explode_terms(
    documents: DataFrame, preprocessor: TextPreprocessor, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode to one row per term (null for empty texts). is_first flags each text's first row."""
    terms = documents.select(
        *keep_cols, posexplode_outer(preprocessor.terms()).alias("pos", "term")
    )
    return terms.withColumn("is_first", coalesce("pos", lit(0)) == 0)


def vocabulary_sizes(
    documents: DataFrame, preprocessor: TextPreprocessor, group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact n_documents and n_terms, and estimate approx_distinct_terms, per group."""
    approx_distinct = theta_sketch_estimate(theta_sketch_agg("term", _SKETCH_BITS))
    return (
        _explode_terms(documents, preprocessor, group_cols)
        .groupBy(*group_cols)
        .agg(
            count_if("is_first").alias("n_documents"),
            count("term").alias("n_terms"),
            approx_distinct.alias("approx_distinct_terms"),
        )
    )


def vocabulary_overlap(
    documents: DataFrame, preprocessor: TextPreprocessor
) -> DataFrame:
    """Return one row of train/test document counts and estimated vocabulary sizes and overlap."""
    is_train = col("is_train")
    is_first = col("is_first")
    split_stats = _explode_terms(documents, preprocessor, ["is_train"]).agg(
        count_if(is_first & is_train).alias("n_train"),
        count_if(is_first & ~is_train).alias("n_test"),
        theta_sketch_agg(when(is_train, col("term")), _OVERLAP_SKETCH_BITS).alias(
            "train"
        ),
        theta_sketch_agg(when(~is_train, col("term")), _OVERLAP_SKETCH_BITS).alias(
            "test"
        ),
    )
    train_size = theta_sketch_estimate("train")
    test_size = theta_sketch_estimate("test")
    overlap_size = theta_sketch_estimate(theta_intersection("train", "test"))
    return split_stats.select(
        "n_train",
        "n_test",
        train_size.alias("approx_train_words"),
        test_size.alias("approx_test_words"),
        least(overlap_size, train_size, test_size).alias("approx_shared"),
    )


def frequent_terms(
    documents: DataFrame, preprocessor: TextPreprocessor, one_in: int
) -> DataFrame:
    """Return term, approx_n and n_total for terms with relative frequency >= 1 / `one_in`.

    A frequent-items sketch never underestimates. It is sized to overestimate by less than half
    the threshold, so no term below half the threshold is reported. Per-task sketches are
    merged in two stages to bound the input to the final task.
    """
    max_items_tracked = _TRACKED_PER_SHARE * one_in
    terms = documents.select(
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        explode(preprocessor.terms()).alias("term"),
    )
    partial_sketches = terms.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias("sketch"),
        count("*").alias("n"),
    )
    # Spark cannot merge an empty set of sketches; grouping by a constant skips empty input.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top_terms = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {2 * one_in})")), "n_total"
    )
    return top_terms.filter(col("count") * one_in >= col("n_total")).select(
        col("item").alias("term"), col("count").alias("approx_n"), "n_total"
    )


def length_quantiles(
    documents: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute n_documents, approximate token count quantiles and max_tokens per group."""
    lengths = documents.select(*group_cols, size(full_tokens("text")).alias("n_tokens"))
    summary = lengths.groupBy(*group_cols).agg(
        count("*").alias("n_documents"),
        percentile_approx(
            "n_tokens", list(quantiles.values()), _QUANTILE_ACCURACY
        ).alias("at"),
        F.max("n_tokens").alias("max_tokens"),
    )
    quantile_cols = [col("at")[i].alias(name) for i, name in enumerate(quantiles)]
    return summary.select(*group_cols, "n_documents", *quantile_cols, "max_tokens")
