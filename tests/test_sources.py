"""Tests for CSV exports, versioned tables and the shared workspace directory."""

import csv
import io
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from penprint.functions.preparation import TextPreprocessor
from penprint.jobs.ingest import load_all_columns, load_exports
from penprint.operators import corpus, key_set
from penprint.sources import exports, store, tables, workspace
from penprint.sources.store import Table
from penprint.streaming.ingest import load_arriving_exports
from tests.archives import EDGE_CASE_TEXTS
from tests.compare import collect_sorted_rows


def write_exports(export_dir: Path, contents: dict) -> str:
    for file_id, content in contents.items():
        (export_dir / f"export_{file_id}.csv").write_bytes((content or "").encode())
    return str(export_dir)


def parse_exports(spark, export_dir: str):
    return exports.parse_records(exports.read_records(spark, export_dir))


def to_csv(texts, line_terminator) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [("id", "text"), *enumerate(texts)]
    )
    return buffer.getvalue()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_texts_round_trip_through_csv(spark, tmp_path, line_end):
    export_dir = write_exports(tmp_path, {1: to_csv(EDGE_CASE_TEXTS, line_end)})
    tweets_df = exports.select_tweets(parse_exports(spark, export_dir))
    expected = [(i + 1, i, text or None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    assert collect_sorted_rows(tweets_df, "record_num", "tweet_id", "text") == expected


def test_reader_tolerates_malformed_quoting(spark, tmp_path):
    # Synthetic exports, deliberately corrupted for this test.
    malformed_exports = {
        1: 'id,text\n1,"open\n2,x',
        2: 'id,id\r1,a"b"c\n"1"x,\r',
        3: "id\n7",
    }
    parsed_df = parse_exports(spark, write_exports(tmp_path, malformed_exports))
    assert (3, 7) in collect_sorted_rows(
        exports.select_tweets(parsed_df), "file_id", "tweet_id"
    )
    assert collect_sorted_rows(exports.select_validation_errors(parsed_df))


def test_records_keep_source_file_and_order_for_arbitrary_file_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus, "RECORDS_PER_BLOCK", 2)
    file_names = ["ann_1.csv", "bo_1.csv", "al_2.csv", "al_10.csv", "b [c]+%20.csv"]
    file_names += ["tweets-2016-01.csv", "tweets-2016-02.csv", "tweets-2016-10.csv"]
    (input_dir := tmp_path / "inbox").mkdir()
    for name in [*file_names, "notes.txt"]:
        (input_dir / name).write_text(
            "handle,text\n" + "".join(f"{name},{i}\n" for i in range(1, 6))
        )
    record_keys = [(name, i) for name in file_names for i in range(1, 6)]

    loaded_df = load_exports(spark, str(input_dir), f"{tmp_path}/loaded")
    expected = [(n, name, str(i)) for n, (name, i) in enumerate(record_keys, start=1)]
    assert collect_sorted_rows(loaded_df, "tweet_num", "author", "text") == expected
    streamed_df = load_arriving_exports(
        spark, str(input_dir), f"{tmp_path}/streamed", files_per_batch=5
    )
    assert collect_sorted_rows(streamed_df, "file_name", "record_num") == sorted(
        record_keys
    )
    for output_name in ("loaded", "streamed"):
        errors_df = (
            Table(spark, f"{tmp_path}/{output_name}/problems")
            .read()
            .filter("column_name = 'id'")
        )
        assert collect_sorted_rows(errors_df, "file_name") == [
            (name,) for name in sorted(file_names)
        ]


def test_reads_only_specified_files(spark, tmp_path):
    write_exports(tmp_path, {1: "id\n1", 2: "id\n2\n3", 3: "id\n4"})
    file_sizes = {f"{tmp_path}/export_1.csv": 4, f"{tmp_path}/export_2.csv": 6}
    records_df = exports.read_files(spark, file_sizes, whole_file_bytes=5)
    assert not any("export_3" in path for path in records_df.inputFiles())
    assert collect_sorted_rows(
        exports.select_tweets(exports.parse_records(records_df)), "tweet_id"
    ) == [(1,), (2,), (3,)]


def test_loads_all_columns_with_inferred_schema(spark, tmp_path):
    contents = {
        1: 'n,x,Flag,a.b,record_num\n+5,1e999,TRUE,7,NA\n-0,2,false,"1.2K",,surplus\n',
        2: 'flag,x,\n" a ""b""",0.5,1\nshort',
    }
    loaded_df, columns = load_all_columns(
        spark, write_exports(tmp_path, contents), f"{tmp_path}/out"
    )
    assert (
        ",".join(column.header for column in columns) == ",Flag,a.b,flag,n,record_num,x"
    )
    assert dict(loaded_df.dtypes[3:]) == {
        "_2": "bigint",
        "Flag": "boolean",
        "a.b": "string",
        "flag_2": "string",
        "n": "bigint",
        "record_num_2": "string",
        "x": "double",
    }
    assert collect_sorted_rows(loaded_df.drop("file_name")) == [
        (1, 1, None, True, "7", None, 5, None, float("inf")),
        (1, 2, None, False, "1.2K", None, 0, None, 2.0),
        (2, 1, 1, None, None, ' a "b"', None, None, 0.5),
        (2, 2, None, None, None, "short", None, None, None),
    ]


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, n long")


@pytest.mark.parametrize(
    "limits",
    [{}, {"SMALL_TABLE_BYTES": 0}, {"SMALL_TABLE_BYTES": 0, "BROADCAST_BYTES": 0}],
    ids=["small table", "large table", "large table and batch"],
)
def test_upsert_replaces_matching_rows_and_preserves_history(
    spark, tmp_path, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(key_set, name, limit)
    table = Table(spark, f"{tmp_path}/odd [name]")
    table.replace(
        make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)), {"unit": "words"}
    )
    table.upsert(make_key_value_df(spark, ("b", 2), (None, 2)), ["key"])
    table.upsert(make_key_value_df(spark, ("b", 3), ("c", 3)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("b", 3),
        ("c", 3),
        (None, 2),
    ]
    assert collect_sorted_rows(table.read(version=1)) == [("a", 1), ("b", 2), (None, 2)]
    lookup_keys_df = make_key_value_df(spark, (None, 0), ("a", 0), ("c", 0)).select(
        "key"
    )
    assert collect_sorted_rows(table.read(matching=lookup_keys_df)) == [
        ("a", 1),
        ("c", 3),
        (None, 2),
    ]
    assert collect_sorted_rows(table.read(matching=lookup_keys_df.limit(0))) == []
    assert table.properties() == {"unit": "words"}


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version, key in [(0, "a"), (1, "b"), (1, "again"), (0, "again")]:
        table.append(make_key_value_df(spark, (key, version)), version)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("b", 1)]


def test_compaction_preserves_rows_history_and_base_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "PARTS_PER_MERGE", 2)
    writer = Table(spark, str(tmp_path))
    reader = Table(spark, str(tmp_path))
    writer.replace(make_key_value_df(spark, ("a", 0), ("b", 0)), {"unit": "words"})
    base_files = set(reader.read().inputFiles())
    for n in range(1, 5):
        writer.upsert(make_key_value_df(spark, ("a", n)), ["key"])
    assert (
        len(
            {Path(path).parent for path in set(reader.read().inputFiles()) ^ base_files}
        )
        == 1
    )
    for n in range(5):
        assert collect_sorted_rows(reader.read(version=n)) == [("a", n), ("b", 0)]
    assert collect_sorted_rows(reader.changes(2)) == [("a", 2)]
    assert reader.properties() == {"unit": "words"}


def test_outlier_key_does_not_widen_scan_range(spark, monkeypatch):
    monkeypatch.setattr(key_set, "SMALL_TABLE_BYTES", 0)
    keys = key_set.KeySet(spark.range(10_000).filter("id = 5 OR id > 9990"))
    assert spark.range(10_000).filter(keys._is_in_range()).count() == 10
    boundary_df = spark.createDataFrame(
        [(-(2**63),), (0,), (2**63 - 1,), (None,)], "id long"
    )
    assert collect_sorted_rows(
        key_set.KeySet(boundary_df).keep(boundary_df)
    ) == collect_sorted_rows(boundary_df)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_key_value_df(spark, ("a", 1)))
    failing_df = make_key_value_df(spark, ("b", 2)).filter(raise_error("lost").isNull())
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        Table(spark, f"{tmp_path}/missing").read()


def test_workspace_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.make_unique_path(spark, "trial").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "spark://host.example:7077"])
def test_temp_dir_creation_raises_for_cluster_master(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace._create_temp_folder(master)


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.scratch_tables(spark, "trial") as materialize:
        materialized_df = materialize(spark.range(3))
        scratch_dir = Path(
            materialized_df.inputFiles()[0].removeprefix("file://")
        ).parents[1]
        assert (materialized_df.count(), scratch_dir.exists()) == (3, True)
    assert (scratch_dir.exists(), scratch_dir.parent.exists()) == (False, True)


def test_supports_large_stop_word_list_with_duplicates(spark):
    stop_words_df = spark.range(300_000).selectExpr(
        "concat('é', id div 2) AS word", "'english' lexicon"
    )
    stop_words = tables.collect_stop_words(stop_words_df)
    text_df = spark.range(1).selectExpr("'É0 stays é149999 é150000 stays' AS text")
    assert len(stop_words) == 150_000
    assert text_df.select(TextPreprocessor.clean(stop_words).terms()).first()[0] == [
        "stays",
        "é150000",
        "stays",
    ]
