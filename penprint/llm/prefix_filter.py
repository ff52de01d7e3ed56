"""Prefix filtering: partition dissimilar texts that share a template by their rarest shingles.

Shingles are ordered globally by ascending frequency. The overlap of two sets is bounded by the
number of shingles in either set from their first common shingle onwards. For similar sets, that
shingle must therefore lie in a short prefix, and the later it occurs, the smaller the other set
must be (Xiao, Wang, Lin and Yu, Efficient similarity joins for near duplicate detection, 2008).
Template shingles sort last, so they only produce a candidate pair if the template makes up enough
of both texts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number

from penprint.llm.batches import make_text_udf, to_lists
from penprint.llm.hot_keys import skew_aware_join
from penprint.llm.minhash import shingle_sets
from penprint.sources.workspace import Materializer


def rare_shingle_keys(
    texts: DataFrame, shingle_size: int, min_percent: int, materializer: Materializer
) -> DataFrame:
    """Materialize blocking keys (node, key) for (node, text) rows. Similar texts share a key."""

    def hash_shingles(batch: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(batch, shingle_size)
        return to_lists(offsets, hashes.view(np.int64))

    sets = materializer(
        texts.select(
            "node", make_text_udf(hash_shingles, "array<long>")("text").alias("set")
        )
    )
    shingles = sets.selectExpr("node", "size(set) AS size", "explode(set) AS key")
    shingle_counts = materializer(
        shingles.groupBy("key").agg(count("*").alias("n")).filter("n > 1")
    )

    frequency_desc_window = Window.partitionBy("node").orderBy(desc("n"), desc("key"))
    n_remaining = row_number().over(frequency_desc_window).cast("long")
    ranked = skew_aware_join(shingles, shingle_counts, ["key"], "inner").withColumn(
        "n_left", n_remaining
    )
    prefixes = ranked.filter(f"100 * n_left >= {min_percent}L * size")
    max_candidate_size = f"n_left * {100 + min_percent} div {min_percent} - size"
    prefixes = materializer(
        prefixes.selectExpr("node", "key", "size", f"{max_candidate_size} AS room")
    )

    size_bounds = prefixes.groupBy("key").agg(
        count("*").alias("n"),
        F.min("size").alias("smallest"),
        F.max("room").alias("widest"),
    )
    with_bounds = skew_aware_join(
        prefixes, materializer(size_bounds.filter("n > 1")), ["key"], "inner"
    )
    return materializer(
        with_bounds.filter("room >= smallest AND size <= widest").select("node", "key")
    )
