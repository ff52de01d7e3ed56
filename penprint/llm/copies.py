"""First and last deduplication steps: collapse exact duplicates and select canonical records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, monotonically_increasing_id, xxhash64

from penprint.llm.components import connected_components
from penprint.sources.workspace import Materializer

DIGEST_COLUMNS = ["digest_high", "digest_low"]


def select_hashed_texts(documents: DataFrame) -> DataFrame:
    """Select (doc_id, text_hash, text). The hash disambiguates duplicate or null doc_ids."""
    return documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def document_join_condition(documents: DataFrame, document_keys: DataFrame) -> Column:
    """Build the join condition between rows (doc_id, text) and rows (doc_id, text_hash)."""
    same_text = xxhash64(documents["text"]) == document_keys["text_hash"]
    return documents["doc_id"].eqNullSafe(document_keys["doc_id"]) & same_text


def collapse_exact_duplicates(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per digest with a `node` id, its minimum `place` as `first`, and count `n`.

    `passthrough_cols` are retained and must be equal across duplicates. Materialize the result,
    since node ids may change when it is recomputed.
    """
    passthrough_aggs = [first(name).alias(name) for name in passthrough_cols]
    deduplicated = records.groupBy(*DIGEST_COLUMNS).agg(
        F.min("place").alias("first"), count("*").alias("n"), *passthrough_aggs
    )
    return deduplicated.withColumn("node", monotonically_increasing_id())


def select_canonical_records(
    nodes: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    """Return the count `n` and canonical record `stays` of each digest with duplicates or edges.

    The canonical record is the one with the minimum `place` in the connected component.
    """
    with_roots = nodes.join(
        connected_components(edges, store).hint("shuffle_hash"), "node", "left"
    )
    duplicates = with_roots.filter("n > 1 OR root IS NOT NULL").selectExpr(
        *DIGEST_COLUMNS, "n", "first", "coalesce(root, node) AS root"
    )
    duplicates = store(duplicates)
    canonical = duplicates.groupBy("root").agg(F.min("first").alias("stays"))
    return duplicates.join(canonical.hint("rebalance"), "root").select(
        *DIGEST_COLUMNS, "n", "stays"
    )
