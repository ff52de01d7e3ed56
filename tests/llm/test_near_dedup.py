"""Tests for near-duplicate grouping against brute-force pairwise comparison of shingle sets."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from penprint.llm import groups, queries, queries_sql
from penprint.llm.minhash import SignatureLayout, shingle_sets
from penprint.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.compare import collect_sorted_rows
from tests.llm.compare import (
    assert_matches_sql,
    count_tile_rows,
    find_connected_components,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_text,
)


def extract_shingles(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = tuple(re.findall(r"[^\x20\x09-\x0D]+", lowercased))
    return {words[i : i + 5] for i in range(max(len(words) - 4, 1)) if words}


def assert_groups_match_brute_force(spark, texts):
    doc_shingles = [extract_shingles(text) for text in texts]
    roots = find_connected_components(
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2)
        if a and 175 * len(a & b) >= 75 * (len(a) + len(b))
    )
    expected = [
        (i, len(s), roots.get(i, i), roots.get(i, i) == i)
        for i, s in enumerate(doc_shingles)
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicates(documents(spark, texts)).drop("text_hash")
        )
        == expected
    )
    return [row[2] for row in expected]


def make_numbered_text(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.mark.side_by_side
def test_threshold_boundary_transitive_matches_and_edge_cases(spark):
    at_threshold = [make_numbered_text("a", 0, 104), make_numbered_text("a", 0, 79)]
    below_threshold = [make_numbered_text("b", 0, 104), make_numbered_text("b", 0, 78)]
    chain = [make_numbered_text("c", start, start + 104) for start in (30, 0, 20, 10)]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        *EDGE_CASE_TEXTS * 2,
        LONG_TEXT[5_000:],
        "ab " * 9,
    ]
    assert assert_groups_match_brute_force(spark, texts)[:8] == [0, 0, 2, 3, 4, 4, 4, 4]


def test_groups_exceeding_tile_size_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK_ROWS", 30)
    rng, texts = random.Random(4), []
    for i in range(200):
        words = generate_text(0, 100).split()
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(100)] = f"edit{i}"
        texts.append(" ".join(words))
    texts += [
        f"{generate_text(1, 60)} {generate_text(i, i % 25)}" for i in range(2, 100)
    ]
    assert 10 < len(set(assert_groups_match_brute_force(spark, texts))) < 200


def test_pages_sharing_a_template_scale_linearly(spark, monkeypatch):
    tile_row_counts = count_tile_rows(monkeypatch, groups)
    totals = []
    for n_texts in (1_000, 2_000):
        texts = [
            f"{make_numbered_text('t', 0, 150)} {make_numbered_text(f'own{i}x', 0, 45)}"
            for i in range(n_texts)
        ]
        result_df = find_near_duplicates(
            documents(spark, [*texts, f"{texts[7]} and more"])
        )
        assert collect_sorted_rows(
            result_df.filter("NOT kept"), "doc_id", "component_id"
        ) == [(n_texts, 7)]
        totals.append(sum(tile_row_counts) - sum(totals))
    assert totals[1] <= 2.5 * totals[0]


def test_repartitioning_dense_neighbourhoods_preserves_connectivity(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK_ROWS", 12)
    rng = random.Random(8)
    texts = [
        f"{make_numbered_text('t', 0, 150)} {make_numbered_text(f'own{i}x', 0, 20 + i % 40)}"
        for i in range(200)
    ]
    passages = [make_numbered_text(f"passage{i}x", 0, 20) for i in range(25)]
    texts += [
        " ".join([make_numbered_text("u", 0, 90), *rng.sample(passages, 3)])
        for _ in range(250)
    ]
    assert 200 < len(set(assert_groups_match_brute_force(spark, texts))) < 400


@pytest.mark.side_by_side
def test_rows_with_null_or_duplicate_ids_are_matched_by_text(spark):
    a, b = generate_text(1, 40), generate_text(2, 40)
    rows = [(1, a, "stays"), (1, a, "stays"), (2, b, "stays"), (None, a, "stays")]
    rows += [(2, a, "goes"), (3, b, "goes"), (3, b, "goes")]
    deduplicated_df = drop_near_duplicates(make_dataframe(spark, "documents", rows))
    assert collect_sorted_rows(deduplicated_df, "lang") == [("stays",)] * 4


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "layout",
    [SignatureLayout(), SignatureLayout(chunks=5, width=8, errors=2, bits=4)],
    ids=str,
)
def test_signatures_within_radius_share_an_index_key(spark, layout):
    rng = random.Random(7)
    n_minhashes = layout.chunks * layout.width
    interleaved = sorted(
        range(n_minhashes), key=lambda position: position % layout.width
    )
    mutations = [interleaved[: layout.radius + 1], interleaved[: layout.radius], []]
    mutations += [rng.sample(range(n_minhashes), layout.radius) for _ in range(50)]
    signatures = np.zeros((len(mutations), layout.chunks), np.uint64)
    for signature, positions in zip(signatures, mutations):
        for chunk, offset in (divmod(position, layout.width) for position in positions):
            signature[chunk] |= np.uint64(
                rng.randrange(1, 1 << layout.bits) << offset * layout.bits
            )

    table = pa.table(
        {"id": range(len(mutations)), "signature": list(signatures.view(np.int64))}
    )
    keys = collect_sorted_rows(layout.index_keys(spark.createDataFrame(table)))
    baseline_keys = {key for i, key in keys if i == 2}
    assert {i for i, key in keys if key in baseline_keys} == set(
        range(1, len(mutations))
    )
    assert layout.are_close(signatures, signatures[2]).tolist() == [False] + [True] * 52


def test_minhash_mismatch_rate_estimates_jaccard_distance():
    texts = [
        make_numbered_text(f"w{i}x", 0, stop) for i in range(300) for stop in (104, 79)
    ]
    hashes, offsets = shingle_sets(pa.array(texts), 5)
    minhashes = SignatureLayout().compute(hashes, offsets[:-1]).view(np.uint16)
    distances = (minhashes[0::2] != minhashes[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(80 * 0.25, abs=0.7)
    assert distances.var() == pytest.approx(80 * 0.25 * 0.75, rel=0.25)


@pytest.mark.side_by_side
def test_corpus_report_matches_sql_reference(spark, sample_dir):
    report_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(report_df, queries_sql.NEAR_DUPLICATE_GROUPS, sample_dir)
    assert not report_df.filter("NOT kept").isEmpty()
