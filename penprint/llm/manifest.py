"""Merkle manifest for a corpus: a root hash over all documents and an inclusion proof for each.

Each source has a Merkle tree whose leaves are its documents, sorted by doc_id. The roots of those
trees, sorted by source, are the leaves of a top-level tree. Trees are split into blocks of bounded
size, with the block roots of one tier forming the leaves of the next, so no task has to hold an
entire source. Texts are hashed during the scan; only digests are shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    nvl,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
)

from penprint.llm.batches import split_by_weight
from penprint.llm.hot_keys import skew_aware_join
from penprint.llm.tree_blocks import DIGEST_BYTES, BlockLayout
from penprint.operators.numbering import number_rows
from penprint.sources.store import Table
from penprint.sources.workspace import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF_TYPE = "array<struct<before: string, after: string>>"
_PROOFS_PER_BATCH = 4_096


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<byte length>:<value>` or `-` if null."""

    def encode_field(name: str) -> Column:
        value = col(name).cast("string")
        return nvl(
            concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
        )

    return sha2(concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf and its proof, without reading the manifest."""
    leaf_col = col(leaf) if isinstance(leaf, str) else leaf
    return aggregate(
        proof,
        leaf_col,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A manifest's materialized tables and its Merkle `root`, which is None for an empty corpus.

    `entries` holds each document's source, doc_id and leaf digest, its source index (`tree`) and
    its `position` in that tree. `blocks` holds the node arrays, keyed by tier, tree and block. The
    first `source_tiers` tiers hold the per-source trees, and the rest hold the top-level tree.
    """

    entries: DataFrame
    blocks: DataFrame
    layout: BlockLayout
    fields: Sequence[str]
    source_tiers: int
    n_tiers: int
    root: str | None

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        fields: Sequence[str] = FIELDS,
        layout: BlockLayout = BlockLayout(),
    ) -> Self:
        """Build a manifest over the `fields` of every row. Requires doc_id and source columns.

        Null sources and null doc_ids sort first, and sources are ordered by their UTF-8 bytes.
        Null and empty values hash differently, and texts are never truncated. Every row becomes
        a leaf, including duplicates; ties on doc_id are broken by leaf digest.
        Other columns are ignored. The root does not depend on the block height.
        """
        leaves = documents.select("source", "doc_id", leaf_digest(fields).alias("leaf"))
        leaves = materialize(leaves.withColumn("copy", monotonically_increasing_id()))
        numbered = number_rows(leaves, leaves.columns, "number", start=0)
        source_ranges = numbered.groupBy("source").agg(
            expr("min(number) first"), expr("count(*) n")
        )
        trees = number_rows(source_ranges, ["first"], "tree", start=0)
        n_trees, max_leaves = trees.agg(count("*"), F.max("n")).first()

        # Wrap the join key in a struct to make the join null-safe.
        join_inputs = [
            df.withColumn("source", struct("source")) for df in (numbered, trees)
        ]
        entries = skew_aware_join(*join_inputs, ["source"], "inner").selectExpr(
            "source.source", "doc_id", "leaf", "tree", "number - first AS position", "n"
        )
        entries = materialize(entries)

        nodes = entries.selectExpr("tree", "n", "position", "leaf AS digest")
        lower_tiers, subroots = _build_tiers(nodes, max_leaves or 0, layout)
        nodes = subroots.selectExpr(
            "0L AS tree", f"{n_trees}L AS n", "tree AS position", "digest"
        )
        upper_tiers, root_df = _build_tiers(nodes, n_trees, layout)
        tiers = [
            tier.withColumn("tier", lit(k))
            for k, tier in enumerate(lower_tiers + upper_tiers)
        ]
        root = root_df.agg(F.max("digest")).first()[0]
        blocks = reduce(DataFrame.union, tiers)
        return cls(
            entries.drop("n"),
            blocks,
            layout,
            fields,
            len(lower_tiers),
            len(tiers),
            root,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the manifest from the last completed `save` to `path`."""
        blocks = Table(spark, f"{path}/blocks")
        properties = blocks.properties()
        entries = Table(spark, f"{path}/entries").read(
            properties.pop("entries_version")
        )
        return cls(
            entries,
            blocks.read(),
            BlockLayout(**properties.pop("layout")),
            **properties,
        )

    def save(self, path: str) -> None:
        """Write the `entries` and `blocks` tables under `path`."""
        spark = self.entries.sparkSession
        entries = Table(spark, f"{path}/entries")
        entries.replace(self.entries)
        properties = {
            k: v for k, v in vars(self).items() if not isinstance(v, DataFrame)
        }
        properties |= {
            "layout": asdict(self.layout),
            "entries_version": entries.version,
        }
        Table(spark, f"{path}/blocks").replace(self.blocks, properties)

    def prove(self, entries: DataFrame) -> DataFrame:
        """Add the inclusion `proof` and source `subroot` to a subset of this manifest's `entries`.

        A proof has one (before, after) step per level from leaf to root, holding the concatenated
        sibling digests on each side. Only the blocks on those paths are unpacked.
        """
        return self._climb(entries, tier=0)

    def audit(self, documents: DataFrame) -> DataFrame:
        """Verify a copy of the corpus, returning each entry with proof, folded_root and `verified`.

        folded_root is recomputed from the proof and the input row with the entry's doc_id, and is
        null if that row is missing. If several rows match, an unchanged one is preferred, then the
        one with the smallest leaf digest. The doc_id match is null-safe. Use `unlisted` to find
        rows that have no entry.
        """
        received = materialize(self._leaves_of(documents).distinct())
        fallback_leaves = received.groupBy("key").agg(F.min("leaf").alias("other"))
        joined = (
            self.entries.withColumn("key", struct("doc_id"))
            .join(received.withColumn("same", col("leaf")), ["key", "leaf"], "left")
            .join(fallback_leaves, "key", "left")
            .select(
                *self.entries.columns, coalesce("same", "other").alias("received_leaf")
            )
        )
        with_proofs = self.prove(materialize(joined))
        with_roots = with_proofs.withColumn(
            "folded_root", compute_root_from_proof("received_leaf", "proof")
        )
        return with_roots.withColumn(
            "verified", col("folded_root").eqNullSafe(self.root)
        )

    def unlisted(self, documents: DataFrame) -> DataFrame:
        """Return the distinct (doc_id, leaf) of rows added or changed since the manifest was built."""
        received = self._leaves_of(documents).distinct()
        return received.join(self.entries, "leaf", "anti").select("key.doc_id", "leaf")

    def _leaves_of(self, documents: DataFrame) -> DataFrame:
        leaf = leaf_digest(self.fields).alias("leaf")
        return documents.select(struct("doc_id").alias("key"), leaf)

    def _climb(self, leaves: DataFrame, tier: int) -> DataFrame:
        """Build proofs for the given (tree, position) leaves of a tier, recursing into higher tiers."""
        width = self.layout.width
        requests = leaves.selectExpr(
            "tree", f"position div {width} AS block", "struct(*) AS row"
        )
        requests_by_block = requests.groupBy("tree", "block").agg(
            collect_list("row").alias("rows")
        )
        blocks = requests_by_block.join(
            self.blocks.filter(col("tier") == tier), ["tree", "block"]
        )

        is_last_source_tier = tier + 1 == self.source_tiers
        if tier + 1 < self.n_tiers:
            parent_exprs = ["0L", "tree"] if is_last_source_tier else ["tree", "block"]
            roots = (
                requests.selectExpr(*parent_exprs).toDF("tree", "position").distinct()
            )
            parent_proofs = self._climb(roots, tier + 1).toDF(
                "upper_tree", "place", "onward", "subroot"
            )
            blocks = blocks.withColumns(
                dict(zip(["upper_tree", "place"], map(expr, parent_exprs)))
            )
            blocks = blocks.join(parent_proofs, ["upper_tree", "place"])
        else:
            blocks = blocks.selectExpr(
                "*", f"array()::{_PROOF_TYPE} AS onward", "string(NULL) subroot"
            )
        if is_last_source_tier:
            blocks = blocks.withColumn("subroot", _block_root())
        return _with_siblings(blocks, self.layout)


def _block_root() -> Column:
    return lower(F.hex(substring("nodes", 1, DIGEST_BYTES)))


def _build_tiers(
    nodes: DataFrame, max_leaves: int, layout: BlockLayout
) -> tuple[list[DataFrame], DataFrame]:
    """Return the materialized block tiers and tree roots for (tree, n, position, digest) leaves.

    `n` is the tree's leaf count, at most `max_leaves`. A tree that reaches its root early is
    carried through the remaining tiers as a block of height 0.
    """

    @arrow_udf("binary")
    def build_blocks(leaves: pa.Array, n: pa.Array) -> pa.Array:
        return layout.build(leaves, layout.heights(n.to_numpy()))

    ordered_digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    block = expr(f"position div {layout.width} AS block")
    grouped = nodes.groupBy("tree", "n", block).agg(ordered_digests.alias("leaves"))
    blocks = materialize(
        grouped.withColumn("nodes", build_blocks("leaves", "n")).drop("leaves")
    )
    roots = blocks.select(
        "tree",
        expr(f"(n - 1) div {layout.width} + 1 AS n"),
        col("block").alias("position"),
        _block_root().alias("digest"),
    )
    if max_leaves <= layout.width:
        return [blocks], roots
    upper_tiers, roots = _build_tiers(
        roots, (max_leaves - 1) // layout.width + 1, layout
    )
    return [blocks, *upper_tiers], roots


def _with_siblings(requested_blocks: DataFrame, layout: BlockLayout) -> DataFrame:
    """Explode each block's `rows` and add proofs: the in-block steps, then the `onward` steps."""

    def extract_siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in split_by_weight(
                batch["rows"].value_lengths().to_numpy(), _PROOFS_PER_BATCH
            ):
                blocks = batch[batch_slice]
                heights = layout.heights(blocks["n"].to_numpy())
                n_leaves = blocks["n_leaves"]
                steps = layout.siblings(
                    blocks["nodes"], heights, n_leaves.to_numpy(), blocks["at"]
                )
                block_fields = blocks.select(["onward", "subroot"])
                block_fields = block_fields.take(blocks["rows"].value_parent_indices())
                columns = [blocks["rows"].flatten(), steps, *block_fields.columns]
                yield pa.record_batch(
                    columns, ["row", "steps", *block_fields.column_names]
                )

    width = layout.width
    blocks = requested_blocks.selectExpr(
        "rows",
        f"transform(rows.position, position -> position % {width}) AS at",
        f"least(n - block * {width}, {width}) AS n_leaves",
        *("n", "nodes", "onward", "subroot"),
    )
    schema = blocks.selectExpr(
        "rows[0] AS row", "onward AS steps", "onward", "subroot"
    ).schema
    with_steps = blocks.mapInArrow(extract_siblings, schema)
    return with_steps.select(
        "row.*", concat("steps", "onward").alias("proof"), "subroot"
    )
