"""Test benchmark decontamination against a brute-force search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from penprint.llm import queries, queries_sql, wu_manber
from penprint.llm.decontamination import drop_contaminated, find_contamination
from penprint.llm.wu_manber import WindowSearch
from tests.compare import collect_sorted_rows
from tests.llm.compare import assert_matches_sql
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    get_physical_plan,
    generate_text,
)


def extract_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def search(text, items, window=10):
    words = extract_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = extract_words(item_text)
        size = min(len(item_words), window)
        windows = {
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        }
        for start in range(len(words)):
            if words[start : start + size] in windows:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def assert_search_matches_brute_force(seed, window):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "longer0word0one", "longer0word0two"][: 2 + seed % 3]
    texts, item_texts = (
        [
            " ".join(rng.choices(vocabulary, k=rng.randrange(word_limit)))
            for _ in range(20)
        ]
        for word_limit in (150, 16)
    )
    ids = [f"{i:02}" for i in range(len(item_texts))]
    actual = WindowSearch(pa.array(ids), pa.array(item_texts), window)(pa.array(texts))
    expected = [search(text, list(zip(ids, item_texts)), window) for text in texts]
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected


@pytest.mark.parametrize("window", [1, 3, 4, 10])
def test_search_finds_all_occurrences(window):
    for seed in range(6):
        assert_search_matches_brute_force(seed, window)


def test_hash_collisions_are_resolved_by_word_comparison(monkeypatch):
    monkeypatch.setattr(
        wu_manber, "_run_hashes", lambda _, starts, n: np.zeros(len(starts), np.uint64)
    )
    assert_search_matches_brute_force(2, 10)


BENCHMARK_ITEMS = [
    (9, generate_text(1, 30)),
    (10, generate_text(1, 30).upper()),
    (10, generate_text(1, 30)),
    (3, "Two, three!"),
    (4, "élan \u212a"),
    (5, None),
    (6, "?!"),
    (None, "nul in side"),
    (7, LONG_TEXT[-300:]),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 9),
    generate_text(1, 10),
    "x two",
    "three y",
    "élan k",
]


@pytest.mark.side_by_side
@pytest.mark.parametrize("part_bytes", [1 << 20, 150], ids=["at once", "in parts"])
def test_find_contamination_handles_edge_case_texts_and_items(spark, part_bytes):
    docs = documents(spark, TEXTS)
    benchmark = make_dataframe(spark, "benchmark", BENCHMARK_ITEMS)
    result = find_contamination(docs, benchmark, part_bytes=part_bytes)
    assert ("Exchange" in get_physical_plan(result)) == (part_bytes == 150)
    assert collect_sorted_rows(result.drop("text")) == [
        (i, *search(t, BENCHMARK_ITEMS)) for i, t in enumerate(TEXTS)
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []], ids=["some items", "no items"])
def test_only_contaminated_documents_are_dropped(spark, items):
    clean_docs = drop_contaminated(
        documents(spark, TEXTS), make_dataframe(spark, "benchmark", items)
    )
    assert collect_sorted_rows(clean_docs) == [
        (i, t) for i, t in enumerate(TEXTS) if not search(t, items)[1]
    ]


@pytest.mark.side_by_side
def test_contamination_report_matches_sql(spark, sample_dir):
    report = queries.contamination_report(spark, sample_dir)
    assert_matches_sql(report, queries_sql.CONTAMINATION_REPORT, sample_dir)
    assert 0 < report.filter("contaminated").count() < report.count() / 4
