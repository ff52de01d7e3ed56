"""Tests for shuffle behavior when joining terms to a table that is too large to broadcast."""

import pytest

from penprint.functions.preparation import TextPreprocessor
from penprint.models.cross_validation import cross_validate
from penprint.models.multiclass import MulticlassBayes
from penprint.operators import term_table
from penprint.operators.term_table import TermTable
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.measure import measuring

N_TEXTS, N_COMMON, N_CLASSES = 2_000, 30, 5


@pytest.fixture
def documents(spark):
    """Build documents that each contain all common words plus one unique word."""
    common_words = " ".join(f"w{i}" for i in range(N_COMMON))
    label_expr = f"id % {N_CLASSES} AS label"
    text_expr = f"'{common_words} own' || id AS text"
    return spark.range(N_TEXTS).selectExpr("id", label_expr, text_expr)


def test_common_terms_are_not_shuffled_once_per_class(
    spark, documents, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    model = MulticlassBayes.fit(documents, TextPreprocessor.raw())
    expected = collect_sorted_rows(model.predict(documents))
    monkeypatch.setattr(term_table, "BROADCAST_BYTES", 50_000)
    with measuring(spark) as metrics:
        assert_same_rows(collect_sorted_rows(model.predict(documents)), expected)
    assert metrics.shuffled_rows < 2 * N_TEXTS * N_COMMON


def test_rare_term_equal_to_salt_value_matches_only_itself(spark, monkeypatch):
    monkeypatch.setattr(term_table, "BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(term_table, "_LANES", 1)
    rows = [("all", 1_000, -1), *[("0", 1, value) for value in range(30)]]
    table = TermTable(spark.createDataFrame(rows, "term string, n long, value long"))
    terms_df = spark.createDataFrame(
        [("all",), ("0",), ("new",), (None,)], "term string"
    )
    expected = [
        *[(term, value) for term, _, value in rows],
        ("new", None),
        (None, None),
    ]
    assert_same_rows(collect_sorted_rows(table.attach(terms_df, "value")), expected)


def test_cross_validation_shuffles_each_term_occurrence_once(
    spark, documents, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    folds_df = documents.selectExpr(
        "id", "label = 0 AS label", "text", "int(id % 2 + 1) AS fold"
    )
    expected = collect_sorted_rows(cross_validate(folds_df, TextPreprocessor.raw(), 2))
    monkeypatch.setattr(term_table, "BROADCAST_BYTES", 50_000)
    report_df = cross_validate(folds_df, TextPreprocessor.raw(), 2)
    with measuring(spark) as metrics:
        assert collect_sorted_rows(report_df) == expected
    assert metrics.shuffled_rows < N_TEXTS * (N_COMMON + 5)
