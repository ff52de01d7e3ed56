"""Compare each document in a corpus with its edited version and with the next document."""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    lead,
    length,
    posexplode,
    sha2,
    size,
    struct,
    when,
)

from penprint.functions.arrays import literal_array
from penprint.llm.fingerprints import fingerprint, subtract_fingerprints
from penprint.llm.rows import append_struct_fields


def pair_with_next(documents: DataFrame) -> DataFrame:
    """Return (doc_id, text, fingerprint, next_text, next_fingerprint) for each document.

    Documents are ordered by descending doc_id, nulls last, wrapping from the last to the first.
    Rows are range-partitioned by id. Each range also gets a copy of the highest-id document in the
    range below it, so texts are shuffled once and each task processes a single range.

    Null texts become empty strings, and texts are never truncated. Ties on doc_id are broken by
    text. Empty input returns no rows, and other columns are ignored.
    """
    texts = documents.selectExpr(
        "doc_id",
        f"coalesce(doc_id, {-(1 << 63)}L) AS key",
        "coalesce(text, '') AS text",
    )
    n_partitions = max(
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2
    )
    quantiles = [i / n_partitions for i in range(1, n_partitions)]
    bounds = sorted(
        set(texts.approxQuantile("key", quantiles, 0.05 / n_partitions))
    ) or [0.0]
    splits = [float("-inf"), *bounds, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="key", outputCol="part").transform(
        texts
    )
    bucketed = bucketed.withColumn("part", col("part").cast("int"))

    max_keys = dict(bucketed.groupBy("part").agg(F.max("key")).collect())
    nonempty_buckets = sorted(max_keys)
    next_buckets = dict(
        zip(nonempty_buckets, nonempty_buckets[1:] + nonempty_buckets[:1])
    )
    max_key, next_bucket = (
        literal_array(map(lookup.get, range(len(splits))), "long")[col("part")]
        for lookup in (max_keys, next_buckets)
    )
    target_buckets = array_compact(
        array("part", when(col("key") == max_key, next_bucket.cast("int")))
    )
    exploded = bucketed.select(
        "doc_id", "key", "text", posexplode(target_buckets).alias("borrowed", "home")
    )
    window = Window.partitionBy("home").orderBy("borrowed", desc("key"), "text")
    lead_columns = {
        f"next_{name}": lead(name).over(window) for name in ("text", "fingerprint")
    }
    fingerprinted = exploded.repartitionById(n_partitions, "home").withColumn(
        "fingerprint", fingerprint("text")
    )
    paired = fingerprinted.withColumns(lead_columns).filter("borrowed = 0")
    return paired.select("doc_id", "text", "fingerprint", *lead_columns)


def build_similarity_report(versions: DataFrame) -> DataFrame:
    """Compare each row from `pair_with_next` with its `edited` text and with the next document.

    near_edited and near_next are similarities that `subtract_fingerprints` computes from the
    fingerprints alone. n_removed and n_added count the paragraphs changed by the edit. Null texts
    are treated as empty. Rows are processed independently, empty input returns no rows, and other
    columns are ignored.
    """
    texts = versions.fillna("", "edited")
    fingerprinted = append_struct_fields(
        texts, struct(fingerprint("edited")), ["edited_fingerprint"]
    )
    diff = subtract_fingerprints("fingerprint", "edited_fingerprint")
    return append_struct_fields(
        fingerprinted, diff, ["removed", "added", "near_edited", "width"]
    ).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        subtract_fingerprints("fingerprint", "next_fingerprint")["likeness"].alias(
            "near_next"
        ),
        size("removed").alias("n_removed"),
        size("added").alias("n_added"),
    )
