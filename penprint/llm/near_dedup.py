"""Near-duplicate detection using a Hamming join on MinHash signatures.

1. A single scan computes a digest and a signature of each document's shingle set. Documents with
   identical sets are collapsed into one representative.
2. A multi-index join groups signatures within the Hamming radius into candidate clusters.
3. Each cluster's texts are fetched, and candidate pairs are verified on their full shingle sets.
4. Pages that share a template have close signatures without being near duplicates, which creates
   oversized clusters. An exact prefix filter splits those, and steps 2 and 3 rerun on the parts.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, struct

from penprint.functions.numeric import total
from penprint.llm.batches import (
    mix64,
    counts_to_offsets,
    ranges,
    slice_texts,
    make_text_udf,
    to_lists,
    to_struct,
)
from penprint.llm.components import connected_components
from penprint.llm.copies import (
    DIGEST_COLUMNS,
    select_canonical_records,
    collapse_exact_duplicates,
    select_hashed_texts,
    document_join_condition,
)
from penprint.llm.groups import build_candidate_groups, link_groups, link_groups_bounded
from penprint.llm.hot_keys import skew_aware_join
from penprint.llm.minhash import SignatureLayout, shingle_sets
from penprint.llm.prefix_filter import rare_shingle_keys
from penprint.llm.rows import append_struct_fields
from penprint.sources.workspace import Materializer, materialize, scratch_tables

_IS_LINKABLE = "n_shingles > 0 AND doc_id IS NOT NULL"
_MIN_SIGNATURES_PER_TASK = 5_000
# Replicating a group's members this many times costs about as much as splitting the group again.
_MAX_UNRESOLVED_BLOCKS = 8
# Each signature lands in dozens of buckets, so buckets have a lower size limit.
_MAX_UNRESOLVED_SIGNATURE_BLOCKS = 4
# Texts are slower to compare than signatures, so their tiles have fewer rows. For all-pairs
# comparisons, however, larger tiles reduce replication.
_TEXT_WORK, _ALL_PAIRS_WORK = 2, 1 / 8


def find_near_duplicates(
    documents: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    signatures: SignatureLayout = SignatureLayout(),
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept, text_hash) for each (doc_id, text) row.

    Documents are linked if their signatures are close and their shingle sets have a Jaccard
    similarity of at least `min_percent`. component_id is the smallest doc_id in the connected
    component, and that document is kept. A lower `min_percent` requires `signatures` that allow
    more errors.

    Null texts and texts with no words have no shingles or links. Texts are never truncated.
    Rows that share a doc_id are each evaluated on their own text, so identical rows are kept or
    dropped together. A row with a null doc_id is never linked and is kept with a null
    component_id. Empty input returns no rows, and other columns are ignored.
    """
    texts = select_hashed_texts(documents)
    with scratch_tables(documents.sparkSession, "near-duplicates") as store:
        sketches = store(_compute_signatures(texts, shingle_words, signatures))
        linkable = sketches.filter(_IS_LINKABLE)
        keyed = linkable.withColumn("place", struct("doc_id", "text_hash"))
        nodes = store(collapse_exact_duplicates(keyed, "n_bytes", "signature"))

        clusters = _cluster_by_signature(
            _build_index_keys(nodes, signatures), nodes, signatures, store
        )
        candidate_nodes = nodes.join(clusters.hint("shuffle_hash"), "node")
        candidate_nodes = candidate_nodes.select(
            "first.*", "node", "key", "n_bytes", "signature"
        )
        candidate_texts = texts.join(
            candidate_nodes.hint("shuffle_hash"), ["doc_id", "text_hash"]
        )
        candidates = store(candidate_texts.drop("doc_id", "text_hash").distinct())
        links = _verify_candidates(
            candidates, signatures, shingle_words, min_percent, store
        )
        canonical_records = store(select_canonical_records(nodes, links, store))

        is_duplicate = "coalesce(stays.doc_id < doc_id, false)"
        return materialize(
            skew_aware_join(linkable, canonical_records, DIGEST_COLUMNS, "left")
            .unionByName(
                sketches.filter(f"NOT ({_IS_LINKABLE})"), allowMissingColumns=True
            )
            .selectExpr(
                "doc_id",
                "n_shingles",
                f"if({is_duplicate}, stays.doc_id, doc_id) AS component_id",
                f"NOT {is_duplicate} AS kept",
                "text_hash",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, earlier_versions: DataFrame | None = None, **settings
) -> DataFrame:
    """Return the rows of `documents` that `find_near_duplicates` keeps, with all their columns.

    `earlier_versions` holds each document's previous `text` with its current doc_id and text_hash.
    If given, documents whose previous texts were near duplicates are dropped first, and the rest
    are then deduplicated on their current text.
    """
    if earlier_versions is None:
        return _exclude_documents(
            documents, _find_duplicate_keys(documents, **settings)
        )
    with scratch_tables(documents.sparkSession, "earlier-versions") as store:
        earlier = store(earlier_versions)
        hashes = earlier.selectExpr(
            "doc_id", "text_hash AS now", "xxhash64(text) AS text_hash"
        )
        prior_duplicates = hashes.join(
            _find_duplicate_keys(earlier, **settings), ["doc_id", "text_hash"], "semi"
        )
        prior_duplicates = materialize(
            prior_duplicates.selectExpr("doc_id", "now AS text_hash")
        )
    with scratch_tables(documents.sparkSession, "remaining-texts") as store:
        remaining = store(
            _exclude_documents(documents.select("doc_id", "text"), prior_duplicates)
        )
        return _exclude_documents(
            documents,
            prior_duplicates.union(_find_duplicate_keys(remaining, **settings)),
        )


def _find_duplicate_keys(documents: DataFrame, **settings) -> DataFrame:
    labeled = find_near_duplicates(documents, **settings)
    return labeled.filter("NOT kept").select("doc_id", "text_hash")


def _exclude_documents(documents: DataFrame, drop_keys: DataFrame) -> DataFrame:
    drop_keys = drop_keys.distinct()
    return documents.join(
        drop_keys.hint("shuffle_hash"),
        document_join_condition(documents, drop_keys),
        "anti",
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, signatures: SignatureLayout
) -> DataFrame:
    def compute_sketches(batch: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(batch, shingle_words)
        sizes = np.diff(offsets)
        high, low = (
            np.diff(np.cumulative_sum(hashes, include_initial=True)[offsets]).view(
                np.int64
            )
            for hashes in (shingles, mix64(shingles))
        )
        chunks = signatures.compute(shingles, offsets[:-1][sizes > 0]).view(np.int64)
        chunk_lists = to_lists(
            counts_to_offsets((sizes > 0) * signatures.chunks), chunks.ravel()
        )
        return to_struct(high=high, low=low, size=sizes, chunks=chunk_lists)

    sketch_udf = make_text_udf(
        compute_sketches, "high long, low long, size long, chunks array<long>"
    )
    with_sizes = texts.withColumn("n_bytes", octet_length("text"))
    return append_struct_fields(
        with_sizes, sketch_udf("text"), [*DIGEST_COLUMNS, "n_shingles", "signature"]
    ).drop("text")


def _build_index_keys(nodes: DataFrame, signatures: SignatureLayout) -> DataFrame:
    # Each signature explodes into dozens of keys, so a whole file split is too large for one task.
    max_tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(max_tasks, nodes.count() // _MIN_SIGNATURES_PER_TASK + 1)
    return signatures.index_keys(nodes.select("node", "signature").repartition(n_tasks))


def _cluster_by_signature(
    keys: DataFrame, nodes: DataFrame, signatures: SignatureLayout, store: Materializer
) -> DataFrame:
    """Cluster nodes that share a key in `keys` and have close signatures.

    Returns (node, key), with one new key per connected component. All members of an oversized
    bucket are linked, which avoids comparing their signatures without missing any pair.
    """
    n_bytes = lit(8 * signatures.chunks).alias("n_bytes")
    payloads = nodes.select("node", "signature", n_bytes)
    buckets = build_candidate_groups(keys.select("node", "key", n_bytes))
    make_matcher = partial(_make_signature_matcher, signatures)
    links, oversized = link_groups_bounded(
        buckets, payloads, make_matcher, store, _MAX_UNRESOLVED_SIGNATURE_BLOCKS
    )
    if oversized is not None:
        links = store(links.union(oversized.select("node", "group")))
    return connected_components(links, store).toDF("node", "key")


def _verify_candidates(
    candidates: DataFrame,
    signatures: SignatureLayout,
    shingle_words: int,
    min_percent: int,
    store: Materializer,
) -> DataFrame:
    """Compare `candidates` (node, key, n_bytes, signature, text) by key; return materialized links."""
    payloads = candidates.drop("key")
    make_matcher = partial(
        _make_jaccard_matcher, signatures, shingle_words, min_percent
    )

    def build_groups(keys: DataFrame, work_factor: float = _TEXT_WORK) -> DataFrame:
        with_sizes = store(keys.join(payloads.select("node", "n_bytes"), "node"))
        return build_candidate_groups(with_sizes, work_factor, anchor_smallest=True)

    def link_members(members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        return link_groups_bounded(
            members, payloads, make_matcher, store, _MAX_UNRESOLVED_BLOCKS
        )

    links, oversized = link_members(
        build_candidate_groups(candidates, _TEXT_WORK, anchor_smallest=True)
    )
    if oversized is None:
        return links
    unresolved = payloads.join(oversized, "node", "semi")
    keys = rare_shingle_keys(unresolved, shingle_words, min_percent, store)
    if keys.isEmpty():
        return links

    prefix_links, oversized = link_members(
        build_groups(_cluster_by_signature(keys, payloads, signatures, store))
    )
    link_dfs = [links, prefix_links]
    if oversized is not None:
        # Rare shingles can also connect dissimilar texts transitively. Compare those per shingle
        # or per subcluster, whichever requires less replication.
        key_options = keys.join(oversized, "node", "semi"), oversized.withColumnRenamed(
            "group", "key"
        )
        groupings = (build_groups(keys_df, _ALL_PAIRS_WORK) for keys_df in key_options)
        members = min(groupings, key=lambda df: df.agg(total("n_blocks")).first()[0])
        link_dfs.append(link_groups(members, payloads, make_matcher, store))
    return store(reduce(DataFrame.union, link_dfs))


def _make_signature_matcher(
    signatures: SignatureLayout, rows: pa.RecordBatch
) -> Callable:
    matrix = rows["signature"].flatten().to_numpy().reshape(len(rows), -1)
    return lambda left, right: signatures.are_close(matrix[left], matrix[right])


def _make_jaccard_matcher(
    signatures: SignatureLayout,
    shingle_words: int,
    min_percent: int,
    rows: pa.RecordBatch,
) -> Callable:
    match_signatures = _make_signature_matcher(signatures, rows)
    hashes, offsets = zip(
        *(shingle_sets(batch, shingle_words) for batch in slice_texts(rows["text"]))
    )
    sizes = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
    starts = counts_to_offsets(sizes)
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    shingles = encoded.indices.to_numpy()
    in_pivot = np.zeros(len(encoded.dictionary), bool)

    def count_shared_shingles(pivot: int, other_rows: np.ndarray) -> np.ndarray:
        pivot_shingles = shingles[starts[pivot] : starts[pivot + 1]]
        in_pivot[pivot_shingles] = True
        is_shared = in_pivot[shingles[ranges(starts[other_rows], sizes[other_rows])]]
        in_pivot[pivot_shingles] = False
        return np.add.reduceat(is_shared, counts_to_offsets(sizes[other_rows])[:-1])

    def match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_shared = np.zeros(len(left), np.int64)
        close_pairs = np.flatnonzero(match_signatures(left, right))
        pivots, pivot_starts = np.unique(left[close_pairs], return_index=True)
        for pivot, pairs in zip(pivots, np.split(close_pairs, pivot_starts[1:])):
            n_shared[pairs] = count_shared_shingles(pivot, right[pairs])
        return 100 * n_shared >= min_percent * (sizes[left] + sizes[right] - n_shared)

    return match
