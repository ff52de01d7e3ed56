"""Test invertible fingerprints against Python set differences."""

import random
import re
from itertools import product

import pytest
import xxhash

from penprint.llm.fingerprints import (
    WIDTH,
    compare_versions,
    fingerprint,
    paragraph_digests,
    subtract_fingerprints,
)
from penprint.llm.versions import build_similarity_report, pair_with_next
from penprint.sources.workspace import materialize
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    get_physical_plan,
)

pytestmark = pytest.mark.side_by_side

_RNG = random.Random(3)
RANDOM_TEXTS = [
    "\n".join(f"p{_RNG.randrange(90)}" for _ in range(n)) for n in range(0, 100, 7)
]
PAIRS = [
    *product(RANDOM_TEXTS, RANDOM_TEXTS),
    *product(EDGE_CASE_TEXTS, [None, "one two three", RANDOM_TEXTS[3]]),
]


def compute_digests(text):
    digests = (
        xxhash.xxh64_digest(p.encode(), 42) for p in re.findall("[^\r\n]+", text or "")
    )
    return {int.from_bytes(digest, signed=True) for digest in digests}


def make_versions_df(spark, pairs):
    df = make_dataframe(
        spark, "documents", [(i, old, new) for i, (old, new) in enumerate(pairs)]
    )
    return df.selectExpr(
        "doc_id", "text AS new", "lang AS old", "0 AS width", "0 AS state"
    )


def changes(old, new):
    return sorted(compute_digests(old) - compute_digests(new)), sorted(
        compute_digests(new) - compute_digests(old)
    )


def jaccard_similarity(old, new):
    union = compute_digests(old) | compute_digests(new)
    intersection = compute_digests(old) & compute_digests(new)
    return len(intersection) / len(union) if union else 1


def assert_all_changes_found(pairs, rows):
    for pair, (_, diff) in zip(pairs, rows, strict=True):
        assert (diff["removed"], diff["added"]) == changes(*pair)
        assert diff["likeness"] == jaccard_similarity(*pair)


def test_peeling_recovers_every_difference(spark):
    # The "old" and "new" column names are deliberately swapped; this must not affect the result.
    diffs = make_versions_df(spark, PAIRS).select(
        "doc_id", compare_versions("new", "old")
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(diffs))
    assert_all_changes_found(PAIRS, collect_sorted_rows(diffs))


def test_table_width_scales_with_diff_size_not_text_size(spark):
    pairs = [(LONG_TEXT, LONG_TEXT + "\nnew"), (LONG_TEXT, LONG_TEXT.upper())]
    widths = make_versions_df(spark, pairs).select(
        "doc_id", compare_versions("new", "old")["width"]
    )
    (_, small_diff_width), (_, large_diff_width) = collect_sorted_rows(widths)
    assert small_diff_width == WIDTH
    assert 800 <= large_diff_width <= 2_048


def test_subtracting_fingerprints_recovers_all_changes(spark):
    pairs = [
        (LONG_TEXT, "new\n" + LONG_TEXT[:-9]),
        (LONG_TEXT, LONG_TEXT.upper()),
        *PAIRS,
    ]
    fingerprinted = make_versions_df(spark, pairs).select(
        "doc_id", fingerprint("new").alias("a"), fingerprint("old").alias("b")
    )
    diffs = collect_sorted_rows(
        materialize(fingerprinted).select("doc_id", subtract_fingerprints("a", "b"))
    )
    assert_all_changes_found(pairs, diffs)
    assert diffs[0][1]["width"] <= 2 * WIDTH


def test_similarity_report_is_consistent_with_fingerprints(spark):
    ids = [None, -(2**62), *range(0, 90, 3), 87, 2**62]
    rows = [
        (i, RANDOM_TEXTS[k % len(RANDOM_TEXTS)] if k % 9 else None)
        for k, i in enumerate(ids)
    ]
    paired = pair_with_next(make_dataframe(spark, "documents", rows))
    report = build_similarity_report(
        paired.selectExpr("*", "text || next_text AS edited", "0 AS added")
    )
    assert not re.search("Python|Arrow|RDD", get_physical_plan(report))

    ordered_rows = sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1] or "")
    )
    texts = [text or "" for _, text in ordered_rows]
    expected = [
        (
            doc_id,
            len(text),
            jaccard_similarity(text, text + next_text),
            jaccard_similarity(text, next_text),
        )
        for (doc_id, _), text, next_text in zip(
            ordered_rows, texts, texts[1:] + texts[:1]
        )
    ]
    report = materialize(report)
    assert collect_sorted_rows(
        report, "doc_id", "n_chars", "near_edited", "near_next"
    ) == sort_rows(expected)
    recomputed_similarity = subtract_fingerprints("fingerprint", "edited_fingerprint")[
        "likeness"
    ]
    assert report.filter(recomputed_similarity == report.near_edited).count() == len(
        rows
    )


def test_empty_corpus_produces_empty_report(spark):
    paired = pair_with_next(make_dataframe(spark, "documents", []))
    assert (
        build_similarity_report(paired.selectExpr("*", "text AS edited")).collect()
        == []
    )


def test_fingerprints_are_equal_iff_paragraph_sets_are_equal(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a\nb", "b\r\n\r\na\na", "a b"]
    fingerprinted = documents(spark, texts).select(
        "doc_id", fingerprint("text"), paragraph_digests("text")
    )
    _, fingerprints, digests_by_doc = zip(*collect_sorted_rows(fingerprinted))
    assert [
        len(fp) // 96
        for fp in (fingerprints[0], fingerprints[len(EDGE_CASE_TEXTS) - 1])
    ] == [4, 2_048]
    assert [sorted(digests) for digests in digests_by_doc] == [
        sorted(compute_digests(text)) for text in texts
    ]
    for a, b in product(range(len(texts)), repeat=2):
        assert (fingerprints[a] == fingerprints[b]) == (
            set(digests_by_doc[a]) == set(digests_by_doc[b])
        )
