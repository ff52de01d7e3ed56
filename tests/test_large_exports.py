"""Test reads of exports split across multiple tasks against whole-file reads."""

import random

import pytest

from penprint.sources import exports, large_exports
from tests.archives import EDGE_CASE_FILES
from tests.compare import collect_sorted_rows
from tests.measure import measuring
from tests.test_sources import to_csv, write_exports


@pytest.fixture
def read_in_splits(spark, configure, monkeypatch):
    def read(export_dir, split_bytes, chunk_bytes):
        configure("spark.sql.files.maxPartitionBytes", str(split_bytes))
        monkeypatch.setattr(large_exports, "CHUNK_BYTES", chunk_bytes)
        return exports.read_records(spark, export_dir, whole_file_bytes=50)

    return read


@pytest.mark.parametrize(
    "limit", [0, 1 << 20], ids=["summaries joined", "summaries broadcast"]
)
def test_split_read_matches_whole_file_read(
    spark, tmp_path, read_in_splits, monkeypatch, limit
):
    monkeypatch.setattr(large_exports, "BROADCAST_BYTES", limit)
    rng = random.Random(1)
    texts = [f'line {i}\n\n"quoted"\r\n{"," * (i % 7)}\n' for i in range(400)]
    random_texts = [
        "".join(rng.choices(['"', "\n", ",", "é", "\r\n"], k=i % 40))
        for i in range(200)
    ]
    contents = {
        30: to_csv(texts, "\r\n"),
        31: to_csv(
            [*random_texts, "spans splits\n" * 400, "one line " * 400, "\n" * 3_000],
            "\n\n",
        ),
        32: "﻿" + "\n" * 1_500 + 'id,"a header' + "\nof many lines" * 200 + '"\n1,x',
    }
    export_dir = write_exports(tmp_path, EDGE_CASE_FILES | contents)
    expected = collect_sorted_rows(exports.read_records(spark, export_dir))
    assert collect_sorted_rows(read_in_splits(export_dir, 1_000, 300)) == expected


def test_only_records_crossing_chunk_boundaries_are_shuffled(
    spark, tmp_path, read_in_splits
):
    rng = random.Random(2)
    content = to_csv([f"{rng.randbytes(40).hex()}\n{i}" for i in range(40_000)], "\n")
    export_dir = write_exports(tmp_path, {1: content})
    with measuring(spark) as metrics:
        records_df = read_in_splits(export_dir, 500_000, 1 << 20)
        mismatches = collect_sorted_rows(
            records_df.filter("fields[0] != string(record_num - 1)"), "record_num"
        )
    assert mismatches == [(0,)]
    assert metrics.shuffled_rows < 200 and metrics.shuffled_bytes < len(content) / 100


def test_unclosed_quote_is_bounded_by_record_size_limit(
    tmp_path, read_in_splits, monkeypatch
):
    monkeypatch.setattr(large_exports, "LONGEST_RECORD_BYTES", 5_000)
    # Synthetic export, deliberately corrupted with an unclosed quote.
    export_dir = write_exports(
        tmp_path, {1: 'id,text\n1,"a\nb"\n2,"open\n' + "3,lost\n" * 3_000}
    )
    records_df = read_in_splits(export_dir, 4_000, 1_000)
    actual = collect_sorted_rows(records_df, "record_num", "fields")
    assert actual == [(0, ["id", "text"]), (1, ["1", "a\nb"]), (2, [])]
    errors_df = exports.select_validation_errors(
        exports.parse_records(records_df)
    ).filter("record_num > 0")
    assert collect_sorted_rows(errors_df, "record_num", "problem", "found") == [
        (2, "field_count", "0")
    ]
