"""Cluster near-duplicate embeddings using p-stable LSH and exact cosine similarity.

1. Exact duplicates are collapsed into one node, which is hashed to a bucket in each LSH table.
2. Nodes in the same bucket are compared in tiles. A pair is counted only in the first table where
   it collides, so links can be counted without materializing the full edge list.
3. A large cluster of near-duplicates would make this quadratic. However, vectors within half the
   threshold angle of a centroid are all linked to each other. These cliques are detected in skewed
   buckets first, and their members are compared only with vectors outside the clique.
"""

import math
from functools import partial, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from penprint.llm.batches import to_lists, to_struct
from penprint.llm.components import connected_components, draw
from penprint.llm.copies import DIGEST_COLUMNS, collapse_exact_duplicates
from penprint.llm.hot_keys import skew_aware_join
from penprint.llm.projections import (
    RandomProjectionLSH,
    pairwise_cosine_similarity,
    l2_normalize,
    to_matrix,
)
from penprint.llm.tiles import (
    assign_unresolved_pair_tiles,
    map_tiles,
    tile_offsets,
    union_clusters,
)
from penprint.sources.workspace import Materializer, materialize, scratch_tables

BLOCK_ROWS = 256
# Each hash table needs a copy of the vectors, so limit how many tables are shuffled at once.
TABLES_PER_BATCH = 6
_SAMPLE_PER_BUCKET = 32
_ROUNDING_MARGIN = 1e-9
_IS_FINITE_NONZERO = """
    forall(embedding, x -> coalesce(abs(x) < double('inf'), false))
    AND exists(embedding, x -> x != 0)"""


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    recall: float = 0.999,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each input row (vec_id, embedding).

    Two vectors are linked if they share a bucket, match on the `within` column, and have a cosine
    similarity of at least `min_cosine` in double precision. A pair exactly at the threshold is
    found with probability `recall`, and more similar pairs with higher probability. n_links counts
    a row's direct links, component_id is the smallest vec_id in its connected component, and rows
    with that vec_id are marked as kept.

    Rows are kept without any links if their vec_id or `within` value is null, or if their vector
    is null, empty, all zeros, or contains a null or non-finite value. Vectors of different
    dimensions are not compared. Duplicate rows are linked to each other and get identical results.
    Empty input returns no rows, and other columns are ignored.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie strictly between 0 and 1")
    rows = _with_digests(vectors, col(within) if within else lit(0))
    with scratch_tables(vectors.sparkSession, "similar-vectors") as store:
        linkable = rows.filter("is_linkable").withColumnRenamed("vec_id", "place")
        nodes = store(collapse_exact_duplicates(linkable, "scope", "embedding"))
        max_scope_size = nodes.groupBy("scope").count().agg(F.max("count")).first()[0]
        tables = RandomProjectionLSH.for_search(min_cosine, recall, max_scope_size or 0)

        planned_nodes = _plan_skewed_buckets(nodes, tables, min_cosine, store)
        match_batches = [
            store(_compare_candidates(planned_nodes, table_indices, tables, min_cosine))
            for table_indices in batched(range(tables.n_tables), TABLES_PER_BATCH)
        ]
        summary = _summarize_components(
            planned_nodes, reduce(DataFrame.union, match_batches), store
        )
        result = skew_aware_join(
            rows.select("vec_id", *DIGEST_COLUMNS), summary, DIGEST_COLUMNS, "left"
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(stays, vec_id) AS component_id",
        )
        return materialize(result.withColumn("kept", expr("vec_id <=> component_id")))


def drop_similar_vectors(vectors: DataFrame, **kwargs) -> DataFrame:
    """Drop rows whose vec_id `find_similar_vectors` ever marks as not kept, preserving all columns."""
    duplicate_ids = (
        find_similar_vectors(vectors, **kwargs).filter("NOT kept").select("vec_id")
    )
    duplicate_ids = duplicate_ids.distinct()
    return vectors.join(
        duplicate_ids, vectors["vec_id"] == duplicate_ids["vec_id"], "anti"
    )


def _with_digests(vectors: DataFrame, label: Column) -> DataFrame:
    """Add digest columns, hashing scope and embedding for linkable rows and vec_id otherwise."""
    rows = vectors.select("vec_id", "embedding", label.alias("label")).selectExpr(
        "vec_id",
        "embedding",
        "xxhash64(label, size(embedding)) AS scope",
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {_IS_FINITE_NONZERO} AS is_linkable",
    )
    digest_sql = (
        "if(is_linkable, xxhash64({0}, scope, embedding), xxhash64({0}, vec_id))"
    )
    return rows.withColumns(
        {
            name: expr(digest_sql.format(seed))
            for seed, name in enumerate(DIGEST_COLUMNS)
        }
    )


def _assign_buckets(tables: RandomProjectionLSH, vector_col: str) -> Column:
    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array, scopes: pa.Array) -> pa.Array:
        keys = tables.buckets(vectors, scopes.to_numpy())
        return to_lists(tables.n_tables * np.arange(len(keys) + 1), keys.ravel())

    return hash_vectors(vector_col, "scope")


def _plan_skewed_buckets(
    nodes: DataFrame,
    tables: RandomProjectionLSH,
    min_cosine: float,
    store: Materializer,
) -> DataFrame:
    """Add each node's `buckets`, its `clique` if any, and skewed-bucket tiling metadata (`places`).

    In a skewed bucket, members of the largest clique need no comparison with each other. All other
    nodes are flagged `is_loose`.
    """
    hashed = store(nodes.withColumn("buckets", _assign_buckets(tables, "embedding")))
    bucket_keys = hashed.select("node", explode("buckets").alias("group"))
    skewed_buckets = store(
        bucket_keys.groupBy("group").agg(expr("count(*) n")).filter(f"n > {BLOCK_ROWS}")
    )
    if skewed_buckets.isEmpty():
        placements = (
            "map<long, struct<is_loose: boolean, n_blocks: int, n_loose_blocks: int>>"
        )
        return hashed.selectExpr(
            "*", "bigint(NULL) AS clique", f"NULL::{placements} AS places"
        )

    members = store(skew_aware_join(bucket_keys, skewed_buckets, ["group"], "inner"))
    cliques = store(
        _find_cliques(hashed, members, skewed_buckets, tables, min_cosine, store)
    )
    with_cliques = members.join(cliques, "node", "left")
    clique_sizes = with_cliques.groupBy("group", "n", "clique").agg(
        count("clique").alias("size")
    )
    largest_cliques = clique_sizes.groupBy("group", "n").agg(
        F.max(struct("size", "clique")).alias("largest")
    )
    placement = struct(
        expr("NOT coalesce(clique = largest.clique, false) AS is_loose"),
        expr(f"int(ceil(largest.size / {BLOCK_ROWS})) AS n_blocks"),
        expr(f"int(ceil((n - largest.size) / {BLOCK_ROWS})) AS n_loose_blocks"),
    )
    placements = (
        skew_aware_join(
            with_cliques.drop("n"), store(largest_cliques), ["group"], "inner"
        )
        .groupBy("node", "clique")
        .agg(map_from_entries(collect_list(struct("group", placement))).alias("places"))
    )
    return store(hashed.join(placements, "node", "left"))


def _find_cliques(
    nodes: DataFrame,
    members: DataFrame,
    skewed_buckets: DataFrame,
    tables: RandomProjectionLSH,
    min_cosine: float,
    store: Materializer,
) -> DataFrame:
    """Return (node, clique) for members of skewed buckets that are close enough to a centroid.

    Each skewed bucket yields a candidate centroid, which is hashed like any other vector and joined
    to the members of the buckets it hashes to. Each node is assigned its highest-scoring candidate
    within range, so a cluster of near-duplicates shares one centroid. Centroids only reduce the
    number of comparisons; they do not determine which vectors are linked.
    """

    @arrow_udf("share double, centre array<double>")
    def estimate_centroids(samples: pa.Array) -> pa.Array:
        fractions, centroids = zip(
            *(
                _find_densest_neighbourhood(sample.values, min_cosine)
                for sample in samples
            )
        )
        return to_struct(share=pa.array(fractions), centre=pa.array(centroids))

    vectors = nodes.select("node", "scope", "embedding")
    sampled_members = members.filter(
        f"pmod(xxhash64(group, node), n) < {_SAMPLE_PER_BUCKET}"
    )
    samples = sampled_members.join(vectors, "node").groupBy("group", "n", "scope")
    samples = samples.agg(collect_list("embedding").alias("sample"))
    candidates = samples.withColumn("found", estimate_centroids("sample")).selectExpr(
        "scope",
        "struct(n * found.share AS strength, group AS clique, found.centre) AS offer",
    )
    bucketed = candidates.select(
        "offer", explode(_assign_buckets(tables, "offer.centre")).alias("group")
    )
    best_per_bucket = store(
        bucketed.groupBy("group")
        .agg(F.max("offer").alias("offer"))
        .join(skewed_buckets, "group")
    )

    @arrow_udf("boolean")
    def is_near_centroid(embeddings: pa.Array, centroids: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        similarities = np.zeros(len(centroids))
        for mask in (dims == dim for dim in np.unique(dims)):
            unit_vectors, unit_centroids = (
                l2_normalize(to_matrix(v.filter(mask))) for v in (embeddings, centroids)
            )
            similarities[mask] = np.einsum("ij,ij->i", unit_vectors, unit_centroids)
        return pa.array(
            similarities >= math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
        )

    node_candidates = skew_aware_join(
        members.drop("n"), best_per_bucket, ["group"], "inner"
    ).select("node", "offer")
    with_embeddings = node_candidates.distinct().join(vectors, "node")
    in_range = with_embeddings.filter(is_near_centroid("embedding", "offer.centre"))
    best_clique = F.max(struct("offer.strength", "offer.clique"))["clique"]
    return in_range.groupBy("node").agg(best_clique.alias("clique"))


def _find_densest_neighbourhood(
    sample: pa.ListArray, min_cosine: float
) -> tuple[float, np.ndarray]:
    """Return the largest neighbourhood's fraction of the sample and its mean direction."""
    unit_vectors = l2_normalize(to_matrix(sample))
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) | np.eye(
        len(unit_vectors), dtype=bool
    )
    neighbours = adjacency[adjacency.sum(axis=1).argmax()]
    return neighbours.mean(), unit_vectors[neighbours].mean(axis=0)


def _compare_candidates(
    planned_nodes: DataFrame,
    table_indices: tuple[int, ...],
    tables: RandomProjectionLSH,
    min_cosine: float,
) -> DataFrame:
    """Return (node, root, n_found) for similar pairs that first collide in one of the given tables."""
    entries = planned_nodes.withColumn("table", explode(lit(list(table_indices))))
    entries = entries.withColumn("group", expr("buckets[table]"))
    members = entries.withColumn("place", try_element_at("places", "group")).selectExpr(
        *("node", "n", "clique", "embedding", "table", "group"),
        "8 * size(embedding) AS n_bytes",
        "coalesce(place.is_loose, true) AS is_loose",
        "coalesce(place.n_blocks, 0) AS n_blocks",
        "coalesce(place.n_loose_blocks, 1) AS n_loose_blocks",
    )
    compare = partial(_compare_tiles, tables, min_cosine)
    schema = "node long, root long, n_found long"
    return map_tiles(
        assign_unresolved_pair_tiles(members), compare, schema, expr(draw("node"))
    )


def _compare_tiles(
    tables: RandomProjectionLSH, min_cosine: float, rows: pa.RecordBatch
) -> pa.RecordBatch:
    left, right = _find_similar_pairs(rows, min_cosine)
    has_clique = np.asarray(rows["clique"].is_valid())
    cliques = rows["clique"].fill_null(0).to_numpy()
    is_new = ~(has_clique[left] & has_clique[right] & (cliques[left] == cliques[right]))

    matched_indices, (left_pos, right_pos) = np.unique(
        [left, right], return_inverse=True
    )
    buckets = tables.buckets(
        rows["embedding"].take(matched_indices),
        np.zeros(len(matched_indices), np.int64),
    )
    table_indices = rows["table"].to_numpy()[left]
    for earlier_table, keys in enumerate(buckets.T[: table_indices.max(initial=0)]):
        is_new &= (earlier_table >= table_indices) | (keys[left_pos] != keys[right_pos])

    left = left[is_new]
    right = right[is_new]
    n_copies = rows["n"].to_numpy()
    n_found = np.zeros(len(rows), np.int64)
    np.add.at(n_found, np.append(left, right), n_copies[np.append(right, left)])
    roots = rows["node"].take(union_clusters(np.arange(len(rows)), left, right))
    matches = pa.record_batch(
        [rows["node"], roots, n_found], ["node", "root", "n_found"]
    )
    return matches.filter(n_found > 0)


def _find_similar_pairs(rows: pa.RecordBatch, min_cosine: float) -> np.ndarray:
    """Return the row indices of pairs within each tile whose similarity is at least `min_cosine`."""
    is_leading, is_two_sided = (
        np.asarray(rows[name]) for name in ("leads", "is_two_sided")
    )
    vectors = rows["embedding"]
    pairs = [np.zeros((2, 0), np.int64)]
    for start, stop in pairwise(tile_offsets(rows).tolist()):
        if stop - start > 1:
            matrix = to_matrix(vectors[start:stop])
            n_leading = is_leading[start:stop].sum()
            left_matrix = matrix[:n_leading] if is_two_sided[start] else matrix
            left, right = np.nonzero(
                pairwise_cosine_similarity(left_matrix, matrix[n_leading:])
                >= min_cosine
            )
            pairs.append(
                start + np.array([left, right + n_leading])[:, left < right + n_leading]
            )
    return np.hstack(pairs)


def _summarize_components(
    planned_nodes: DataFrame, matches: DataFrame, store: Materializer
) -> DataFrame:
    """Return the count `n`, n_links and canonical vec_id (`stays`) per digest with duplicates or links."""
    members = planned_nodes.filter("clique IS NOT NULL").selectExpr(
        "clique", "node", "n AS own"
    )
    cliques = members.groupBy("clique").agg(
        expr("count(*) AS n"),
        expr("sum(own) AS weight"),
        expr(f"min_by(node, {draw('node')}) AS root"),
    )
    clique_edges = skew_aware_join(members, store(cliques), ["clique"], "inner")
    matches = matches.union(clique_edges.selectExpr("node", "root", "weight - own"))
    matches = store(
        matches.groupBy("node", "root").agg(F.sum("n_found").alias("n_found"))
    )

    linked_nodes = (
        planned_nodes.join(
            matches.groupBy("node").agg(F.sum("n_found").alias("n_found")),
            "node",
            "left",
        )
        .join(
            connected_components(matches.select("node", "root"), store), "node", "left"
        )
        .filter("n > 1 OR n_found > 0")
    )
    linked_nodes = store(
        linked_nodes.selectExpr(
            *DIGEST_COLUMNS,
            "first",
            "n AS n_copies",
            "n - 1 + coalesce(n_found, 0) AS n_links",
            "coalesce(root, node) AS root",
        )
    )
    components = linked_nodes.groupBy("root").agg(
        expr("min(first) stays"), expr("count(*) n")
    )
    with_canonical_id = skew_aware_join(
        linked_nodes, store(components), ["root"], "inner"
    )
    return store(
        with_canonical_id.selectExpr(
            *DIGEST_COLUMNS, "n_copies AS n", "n_links", "stays"
        )
    )
