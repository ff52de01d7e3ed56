"""Contract tests for all operators: nulls, duplicate rows, extra columns and empty inputs."""

import pytest
from pyspark.sql.functions import col, lit

from penprint.llm.alignment import align_tokens
from penprint.llm.byte_tokenizers import load_tokenizer
from penprint.llm.decontamination import find_contamination
from penprint.llm.fingerprints import compare_versions, fingerprint
from penprint.llm.language_id import fit_language_model
from penprint.llm.license_scan import find_licenses
from penprint.llm.line_dedup import remove_repeated_lines
from penprint.llm.near_dedup import find_near_duplicates
from penprint.llm.pieces import encode_documents, load_piece_model
from penprint.llm.queries import ALIGNED_TOKENIZERS, audit_report
from penprint.llm.secret_scan import find_secrets
from penprint.llm.segmentation import count_words
from penprint.llm.token_links import count_links, score_links
from penprint.llm.toxicity import fit_toxicity_model
from penprint.llm.url_filter import filter_urls
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, make_dataframe, generate_text

pytestmark = pytest.mark.side_by_side

# The token is a dummy value, not a real credential.
TEXT = f"http://casino.example/a {generate_text(1, 20)}\nAll rights reserved\ntoken=made-up-value"
ROWS = [
    (1, TEXT, "x"),
    (1, TEXT, "x"),
    (2, "", "x"),
    (3, None, "x"),
    (None, "a b", None),
    (),
]


def judge_urls(rows):
    rules_df = rows.selectExpr("lang AS host", "source AS path", "'block' AS verdict")
    return filter_urls(rows.withColumn("url", col("text")), rules_df, count_words(rows))


def score_toxicity(rows):
    return fit_toxicity_model(rows, rows.withColumn("toxic", col("doc_id") % 2)).score(
        rows
    )


def fingerprint_and_compare(rows):
    output_columns = {
        "print": fingerprint("text"),
        "change": compare_versions("text", "lang"),
    }
    return rows.withColumns(output_columns)


def align_and_score(rows):
    tokenizers = [
        load_tokenizer(rows.sparkSession, name) for name in ALIGNED_TOKENIZERS
    ]
    aligned_df = align_tokens(rows, *tokenizers, packed=True)
    return score_links(aligned_df, count_links(aligned_df))


def audit(rows):
    # Duplicate rows are separate Merkle leaves, so their proofs can differ.
    return audit_report(rows, rows).drop("proof_sha256")


# Conflicting input columns each operator overwrites. Unlisted operators return only their own columns.
OVERWRITTEN_COLUMNS = {
    "pieces": {"token_ids", "n_tokens", "is_lossless"},
    "urls": {"host", "path", "rule", "verdict", "words", "score"},
    "fingerprints": set(),
    "lines": {"n_lines", "n_removed"},
    "secrets": {"secrets"},
    "languages": {"lang_pred", "score", "rejected"},
    "toxicity": {"score"},
    "contamination": {"n_words", "hit_words", "item_ids"},
}
# Name -> (operator, SQL expression to check, (expected for the first row, expected for null text)).
OPERATORS = {
    "pieces": (
        lambda rows: encode_documents(rows, load_piece_model(rows.sparkSession)),
        "n_tokens > 0 AND is_lossless",
        (True, False),
    ),
    "urls": (judge_urls, "host", ("casino.example", "")),
    "fingerprints": (fingerprint_and_compare, "size(change.removed)", (3, 0)),
    "lines": (remove_repeated_lines, "n_lines - n_removed", (3, 0)),
    "secrets": (find_secrets, "size(secrets)", (1, 0)),
    "languages": (
        lambda rows: fit_language_model(rows).identify(rows),
        "lang_pred",
        ("x", "und"),
    ),
    "licenses": (find_licenses, "size(notices)", (1, 0)),
    "toxicity": (score_toxicity, "score BETWEEN 0 AND 1", (True, True)),
    "contamination": (
        lambda rows: find_contamination(
            rows, rows.withColumn("item_id", col("doc_id"))
        ),
        "item_ids",
        (["1"], []),
    ),
    "near duplicates": (find_near_duplicates, "component_id", (1, 3)),
    "alignment": (align_and_score, "n_links >= n_a AND n_groups > 0", (True, False)),
    "manifest": (audit, "verified", (True, True)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_handles_conflicting_columns(spark, name):
    operator, probe_expr, (expected_for_text, expected_for_null) = OPERATORS[name]
    extra_columns = {
        column: lit("extra") for column in [*CONFLICTING_COLUMN_NAMES, "odd.na`me"]
    }
    result_df = operator(
        make_dataframe(spark, "documents", ROWS).withColumns(extra_columns)
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.selectExpr("*", f"{probe_expr} AS probe").collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, 0, 1, 1, 2, 3]
    first, second = (row for row in rows if row.doc_id == 1)
    assert first == second
    assert [first.probe, *(row.probe for row in rows if row.doc_id == 3)] == [
        expected_for_text,
        expected_for_null,
    ]
    passthrough_columns = {
        column for column, value in first.asDict().items() if value == "extra"
    }
    assert passthrough_columns == extra_columns.keys() - OVERWRITTEN_COLUMNS.get(
        name, extra_columns
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, probe_expr, _ = OPERATORS[name]
    assert (
        operator(make_dataframe(spark, "documents", []))
        .selectExpr(probe_expr)
        .collect()
        == []
    )
