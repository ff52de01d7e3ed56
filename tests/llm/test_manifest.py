"""Tests for the Merkle manifest against reference trees hashed level by level in plain Python."""

from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from penprint.llm import queries
from penprint.llm.manifest import FIELDS, Manifest, compute_root_from_proof
from penprint.llm.tables import read_table
from penprint.llm.tree_blocks import BlockLayout
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_dataframe

pytestmark = pytest.mark.side_by_side

SOURCE_SIZES = {None: 2, "": 1, "a": 3, "b": 4, "B": 9, "hot": 100, "～": 10, "🙂": 28}


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_by_hand(row):
    values = [row[name] for name in FIELDS]
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def build_reference_merkle_tree(nodes, arity):
    """Return the root hash and the sibling hashes along each leaf's path to the root."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for position, proof in zip(positions, proofs):
            proof += [
                node
                for k, node in enumerate(sibling_groups[position // arity])
                if k != position % arity
            ]
        nodes, positions = list(map(digest, sibling_groups)), [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def build_expected_manifest(rows, arity=3):
    """Return the expected (doc_id, leaf, subroot, root, proof digest) for each row."""

    def source_key(row):
        return row["source"] is not None, (row["source"] or "").encode()

    def sort_key(row):
        return (
            source_key(row),
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            leaf_by_hand(row),
        )

    source_groups = [
        list(group) for _, group in groupby(sorted(rows, key=sort_key), source_key)
    ]
    subtrees = [
        build_reference_merkle_tree(list(map(leaf_by_hand, group)), arity)
        for group in source_groups
    ]
    root, subroot_proofs = build_reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return sort_rows(
        (
            row["doc_id"],
            leaf_by_hand(row),
            subroot,
            root,
            digest(leaf_proof + subroot_proof),
        )
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    rows = [
        (i * 37 % 157 - 5, f"line\n{i}", "en", source, i)
        for i, source in enumerate(sources)
    ]
    rows += [(200 + i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[0], (200, "same id", None, "odd"), (None, "no id", None, "odd"), ()]
    return make_dataframe(spark, "documents", rows).repartition(3)


@pytest.mark.parametrize(
    ("arity", "height"), [(2, 0), (2, 3), (3, 1), (3, 4), (3, 7), (5, 2)]
)
def test_addresses_follow_van_emde_boas_layout(arity, height):
    def build_layout(level, index, n_levels):
        if n_levels == 1:
            return [(level, index)]
        top_levels = n_levels // 2
        subtree_roots = range(
            index * arity**top_levels, (index + 1) * arity**top_levels
        )
        bottom_nodes = [
            node
            for k in subtree_roots
            for node in build_layout(level - top_levels, k, n_levels - top_levels)
        ]
        return build_layout(level, index, top_levels) + bottom_nodes

    levels, indices = np.array(build_layout(height, 0, height + 1)).T
    addresses = BlockLayout(arity).address(
        np.full(len(levels), height), levels, indices
    )
    assert addresses.tolist() == list(range(len(levels)))


@pytest.mark.parametrize(
    "layout", [BlockLayout(), BlockLayout(3, 2), BlockLayout(2, 3)], ids=str
)
def test_roots_and_proofs_match_reference_across_block_layouts(corpus, layout):
    manifest = Manifest.build(corpus, layout=layout)
    proofs_df = manifest.prove(manifest.entries).withColumn(
        "root", compute_root_from_proof("leaf", "proof")
    )
    actual = [
        (row.doc_id, row.leaf, row.subroot, row.root, digest(map("".join, row.proof)))
        for row in proofs_df.collect()
    ]
    assert sort_rows(actual) == build_expected_manifest(corpus.collect(), layout.arity)
    assert manifest.root == actual[0][3]
    max_block_bytes = manifest.blocks.agg(F.max(length("nodes"))).first()[0]
    assert max_block_bytes <= 32 * layout.size(layout.height + 1)


def test_saved_manifest_detects_changed_missing_and_added_rows(
    spark, corpus, tmp_path_factory
):
    path = str(tmp_path_factory.mktemp("manifest"))
    Manifest.build(corpus).save(path)
    manifest = Manifest.load(spark, path)
    modified_df = corpus.filter("NOT doc_id <=> 7").union(
        make_dataframe(spark, "documents", [(999, "new")])
    )
    modified_df = modified_df.withColumn("lang", expr("if(doc_id <=> 8, 'de', lang)"))
    modified_df = modified_df.withColumn("text", expr("if(doc_id <=> 201, NULL, text)"))

    failed_df = (
        manifest.audit(modified_df)
        .filter("NOT verified")
        .selectExpr("doc_id", "folded_root IS NULL")
    )
    assert collect_sorted_rows(failed_df) == [(7, True), (8, False), (201, False)]
    assert collect_sorted_rows(manifest.unlisted(modified_df), "doc_id") == [
        (8,),
        (201,),
        (999,),
    ]
    proof_df = manifest.prove(manifest.entries.filter("doc_id = 9"))
    assert collect_sorted_rows(
        proof_df.select(compute_root_from_proof("leaf", "proof"))
    ) == [(manifest.root,)]


def test_single_document_root_equals_leaf_hash(spark):
    documents_df = make_dataframe(spark, "documents", [(1, "é", None, "web", 1)])
    leaf = digest(["1:1", "3:web", "-", "1:1", "2:é"])
    report_df = queries.audit_report(documents_df, documents_df)
    assert collect_sorted_rows(report_df) == [
        (1, leaf, leaf, leaf, digest([]), leaf, True)
    ]


def test_corpus_audit_report_matches_reference(spark, sample_dir):
    documents_df = read_table(spark, sample_dir, "documents")
    expected = [
        (*row, row[3], True) for row in build_expected_manifest(documents_df.collect())
    ]
    assert (
        collect_sorted_rows(queries.audit_report(documents_df, documents_df))
        == expected
    )
