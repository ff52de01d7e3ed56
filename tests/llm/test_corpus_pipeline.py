"""Test the pipeline on a corpus with one targeted case per stage, and on edge-case tables."""

import os
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from penprint.llm.pieces import DEFAULT_MODEL
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    SOUTHERN_SYLLABLES,
    make_dataframe,
    generate_text,
    table,
)

pytestmark = pytest.mark.side_by_side

QUESTION = generate_text(700, 20)
FOOTER = generate_text(701, 12)
CLEAN_TEXTS = {
    i: f"{generate_text(i, 50)}\n{generate_text(100 + i, 50)}" for i in range(30)
}


@cache
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def write_corpus(tmp_path_factory):
    def write(rows):
        data_dir = tmp_path_factory.mktemp("corpus")
        pq.write_table(table("documents", rows), data_dir / "documents.parquet")
        pq.write_table(
            table("benchmark", [(1, QUESTION)]), data_dir / "benchmark.parquet"
        )
        return str(data_dir)

    return write


def test_each_stage_removes_targeted_case_and_keeps_clean_documents(
    spark, write_corpus
):
    texts = CLEAN_TEXTS | {
        40: generate_text(40, 80, ["vlo", "xxi"]),
        41: None,
        42: f"{generate_text(42, 50)}\n{FOOTER}",
        43: f"{generate_text(43, 50)}\n{FOOTER}!",
        44: CLEAN_TEXTS[1],
        45: CLEAN_TEXTS[2].replace("\n", " kakaka "),
        46: f"{generate_text(46, 50)} {QUESTION.upper()}",
    }
    rows = [(i, text, "north", "web", len(text or "")) for i, text in texts.items()]
    rows.append((47, generate_text(47, 80, SOUTHERN_SYLLABLES), "south", None, None))
    result = corpus_pipeline.run(spark, write_corpus(rows))

    expected = CLEAN_TEXTS | {42: texts[42], 43: generate_text(43, 50), 47: rows[-1][1]}
    assert collect_sorted_rows(
        result, "doc_id", "token_ids", "n_chars", "is_lossless"
    ) == [(i, library().encode(text), len(text), True) for i, text in expected.items()]


def test_drops_near_duplicate_even_after_shared_lines_are_removed(spark, write_corpus):
    lines = [generate_text(200 + i, 20) for i in range(12)]
    texts = CLEAN_TEXTS | {
        50: "\n".join(lines),
        51: "\n".join([*lines[:5], generate_text(51, 20), *lines[6:]]),
        52: "\n".join([*lines[:4], generate_text(52, 150)]),
    }
    rows = [(i, text, "north", "web", len(text)) for i, text in texts.items()]
    result = corpus_pipeline.run(spark, data_dir := write_corpus(rows)).filter(
        "doc_id >= 50"
    )
    assert collect_sorted_rows(result, "doc_id", "n_chars") == [
        (50, len(texts[50])),
        (52, len(generate_text(52, 150))),
    ]

    unrelated_docs = make_dataframe(
        spark, "documents", [(50, CLEAN_TEXTS[1]), (51, CLEAN_TEXTS[2])]
    )
    assert (
        corpus_pipeline.remove_near_copies(spark, unrelated_docs, data_dir).count() == 2
    )


def test_empty_corpus_produces_empty_output(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([])).isEmpty()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, write_corpus, name
):
    rows = [
        (1, LONG_TEXT, "north"),
        (2, CLEAN_TEXTS[2], "north"),
        (2, CLEAN_TEXTS[2], "north"),
    ]
    rows += [(None, CLEAN_TEXTS[3]), (4, ""), (5, None), ()]
    extra_columns = {column: lit(column) for column in CONFLICTING_COLUMN_NAMES}
    docs = make_dataframe(spark, "documents", rows).withColumns(extra_columns)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_corpus([]))

    expected_rows = sort_rows(
        (*row, None, None)[:2] for row in (rows[:4] if name == "language_id" else rows)
    )
    passthrough_columns = CONFLICTING_COLUMN_NAMES
    if name == "sentencepiece":
        expected_tokens = sort_rows(
            (i, library().encode(text or "")) for i, text in expected_rows
        )
        assert collect_sorted_rows(result, "doc_id", "token_ids") == expected_tokens
        passthrough_columns = sorted(
            set(passthrough_columns) - {"token_ids", "n_tokens", "is_lossless"}
        )
    else:
        assert collect_sorted_rows(result, "doc_id", "text") == expected_rows
        assert result.dtypes == docs.dtypes
    assert set(collect_sorted_rows(result, *passthrough_columns)) == {
        tuple(passthrough_columns)
    }
