"""Read and validate CSV exports of tweets, and infer their column types.

Spark's CSV reader applies one column order to a whole folder and reports neither a record's
position nor its field count. Exports differ in layout, so they are read as text and split into
records and fields by regular expressions in the JVM.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline_outer,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

from penprint.functions.names import unique_column_names
from penprint.functions.times import iso_date, iso_timestamp
from penprint.sources import files
from penprint.sources.csv_syntax import (
    RECORD_PATTERN,
    split_fields,
    null_if_missing,
    unescape_quotes,
)
from penprint.sources.large_exports import assemble_records

# The declared schema: the header names of an export and their types.
EXPORT_SCHEMA = {
    "id": "long",
    "handle": "string",
    "text": "string",
    "is_retweet": "boolean",
    "original_author": "string",
    "time": "string",
    "lang": "string",
    "retweet_count": "long",
    "favorite_count": "long",
    "source_url": "string",
}
# Columns that locate a record. The unique key is (file_name, record_num), as file_id can be null.
RECORD_KEY_COLUMNS = ["file_id", "file_name", "record_num"]
FILE_PATTERN = "*.[cC][sS][vV]"
MAX_WHOLE_FILE_BYTES = 64 << 20

_BYTE_ORDER_MARK = r"^\x{FEFF}"
_FILE_ID_PATTERN = r"(?:^|_)(-?\d+)\.(?i:csv)\z"
_TYPE_PATTERNS = {
    "boolean": r"^(?i:true|false)\z",
    "long": r"^[+-]?\d+\z",
    "double": r"^[+-]?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\z",
}
_COLUMN_TYPES = {"unknown": "string", "integer": "long", "number": "double"}
_TIME_PARSERS = {"date": iso_date, "timestamp_ntz": iso_timestamp}


class ExportColumn(NamedTuple):
    """Mapping from a CSV `header` name to a table column's `name` and data type (`kind`)."""

    header: str
    name: str
    kind: str


def unpack_exports(exports: DataFrame, folder: str) -> None:
    """Write each row of (file_id, content) to `folder` as a CSV file, from the executors."""
    uri = files.to_uri(exports.sparkSession, folder)
    file_system, root = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    file_system.create_dir(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                # Readers skip hidden files, so they never see a failed task's partial output.
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer() or b"")
                file_system.move(temp_path, f"{root}/export_{file_id}.csv")
            yield batch.select(["file_id"])

    exports.select("file_id", "content").mapInArrow(write_files, "file_id long").count()


def read_records(
    spark: SparkSession, folder: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a folder of exports as one (file_id, file_name, record_num, header, fields) row per record.

    The header is record 0. file_id is the file name's numeric suffix, as in export_17.csv, or null
    if there is none. A file of up to `whole_file_bytes` is parsed by the task that reads it,
    without a shuffle; a larger one is split across tasks.
    """
    may_have_large_files = files.get_size_in_bytes(spark, folder) > whole_file_bytes
    return _read_files(
        spark, [folder], [folder] if may_have_large_files else [], whole_file_bytes
    )


def read_files(
    spark: SparkSession,
    sizes: Mapping[str, int],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Like `read_records`, but take a path-to-size mapping to avoid listing the folder."""
    large_paths = [path for path, size in sizes.items() if size > whole_file_bytes]
    return _read_files(spark, list(sizes), large_paths, whole_file_bytes)


def _read_files(
    spark: SparkSession,
    paths: Sequence[str],
    large_paths: Sequence[str],
    whole_file_bytes: int,
) -> DataFrame:
    def scan_files(file_format: str, input_paths: Sequence[str]) -> DataFrame:
        reader = spark.read.format(file_format).options(
            pathGlobFilter=FILE_PATTERN, lineSep="\n"
        )
        df = reader.load([files.escape_glob(path) for path in input_paths]).select(
            "*", "_metadata.*"
        )
        # Spark reports the name URI-encoded, so a plus sign must not be decoded as a space.
        return df.withColumn(
            "file_name", expr("url_decode(replace(file_name, '+', '%2B'))")
        )

    is_small = col("file_size") <= whole_file_bytes
    records = _parse_whole_files(scan_files("binaryFile", paths).filter(is_small))
    if large_paths:
        records = records.unionByName(
            assemble_records(scan_files("text", large_paths).filter(~is_small))
        )
    return records.select(
        regexp_extract("file_name", _FILE_ID_PATTERN, 1)
        .try_cast("long")
        .alias("file_id"),
        "file_name",
        col("record_num").cast("long"),
        "header",
        "fields",
    )


def _parse_whole_files(files_df: DataFrame) -> DataFrame:
    content = regexp_replace(col("content").cast("string"), _BYTE_ORDER_MARK, "")
    with_header = files_df.select(
        "file_name",
        "content",
        split_fields(regexp_extract(content, RECORD_PATTERN, 0)).alias("header"),
    )
    records = regexp_extract_all(content, lit(RECORD_PATTERN), 0)
    exploded = with_header.select(
        "file_name", "header", posexplode(records).alias("record_num", "record")
    )
    return exploded.withColumn("fields", split_fields(col("record"))).drop("record")


def _cast_sql(text: str, kind: str) -> str:
    """Build SQL that casts `text` to type `kind`, or yields null if its format is invalid."""
    if kind == "string":
        return text
    return (
        f"if({text} RLIKE r'{_TYPE_PATTERNS[kind]}', try_cast({text} AS {kind}), NULL)"
    )


def _validation_error_sql(
    condition: str, kind: str, column_name: str, value_sql: str
) -> str:
    fields = f"'{kind}' AS problem, '{column_name}' AS column_name, string({value_sql}) AS found"
    return f"if({condition}, struct({fields}), NULL)"


def _build_validation_checks() -> Iterator[str]:
    yield _validation_error_sql(
        "size(fields) != size(header)", "field_count", "*", "size(fields)"
    )
    for name, data_type in EXPORT_SCHEMA.items():
        is_missing = f"record_num = 0 AND NOT array_contains(header, '{name}')"
        yield _validation_error_sql(is_missing, "missing_column", name, "NULL")
        if data_type != "string":
            has_value = (
                f"record_num > 0 AND size(fields) = size(header) AND {name} IS NOT NULL"
            )
            yield _validation_error_sql(
                f"{has_value} AND {_cast_sql(name, data_type)} IS NULL",
                "bad_value",
                name,
                name,
            )


def parse_records(records: DataFrame) -> DataFrame:
    """Apply the declared schema, resolving columns by name against each file's header.

    Missing and unparseable values become null. Each row lists its validation errors in `problems`.
    """
    field_template = "get(fields, int(array_position(header, '{}')) - 1)"
    return (
        records.withColumns(
            {name: expr(field_template.format(name)) for name in EXPORT_SCHEMA}
        )
        .withColumns({name: expr(null_if_missing(name)) for name in EXPORT_SCHEMA})
        .selectExpr(
            *RECORD_KEY_COLUMNS,
            *[
                f"{_cast_sql(name, data_type)} AS {name}"
                for name, data_type in EXPORT_SCHEMA.items()
            ],
            f"array_compact(array({', '.join(_build_validation_checks())})) AS problems",
        )
        .withColumnRenamed("id", "tweet_id")
    )


def select_tweets(parsed: DataFrame) -> DataFrame:
    """Return one typed tweet per data record, with its record key."""
    return parsed.filter("record_num > 0").drop("problems")


def select_validation_errors(parsed: DataFrame) -> DataFrame:
    """Return one row per missing column, field count mismatch or unparseable value."""
    # inline_outer keeps Spark from adding a size filter, which would parse the records twice.
    errors = parsed.select(*RECORD_KEY_COLUMNS, inline_outer("problems"))
    return errors.filter("problem IS NOT NULL")


def infer_column_types(records: DataFrame, infer_times: bool = False) -> DataFrame:
    """Count the values matching each type per header name, and infer the narrowest common type.

    Dates and timestamps are treated as strings unless `infer_times` is set.
    """
    time_parsers = _TIME_PARSERS if infer_times else {}
    cells = records.select(
        "record_num", "fields", posexplode("header").alias("place", "name")
    )
    values = cells.selectExpr(
        "record_num",
        f"{unescape_quotes('name')} AS column_name",
        f"if(record_num > 0, {null_if_missing('get(fields, place)')}, NULL) AS value",
    )
    counts = values.groupBy("column_name").agg(
        expr("count_if(record_num = 0) AS n_files"),
        expr("count(value) AS n_values"),
        expr(f"count({_cast_sql('value', 'boolean')}) AS n_boolean"),
        expr(f"count({_cast_sql('value', 'long')}) AS n_integer"),
        expr(f"count_if(value RLIKE r'{_TYPE_PATTERNS['double']}') AS n_number"),
        *(
            count(parser(col("value"))).alias(f"n_{data_type}")
            for data_type, parser in time_parsers.items()
        ),
    )
    cases = (
        f"WHEN n_{data_type} THEN '{data_type}'"
        for data_type in ("boolean", "integer", "number", *time_parsers)
    )
    inferred_type_sql = (
        f"CASE n_values WHEN 0 THEN 'unknown' {' '.join(cases)} ELSE 'string' END"
    )
    return counts.withColumn("inferred_type", expr(inferred_type_sql))


def infer_columns(records: DataFrame, infer_times: bool = False) -> list[ExportColumn]:
    """Return one column per header name, with the narrowest type that fits all its values."""
    inferred = infer_column_types(records, infer_times).select(
        "column_name", "inferred_type"
    )
    types = {
        header: _COLUMN_TYPES.get(data_type, data_type)
        for header, data_type in sorted(inferred.collect())
    }
    return list(
        map(
            ExportColumn,
            types,
            unique_column_names(types, RECORD_KEY_COLUMNS),
            types.values(),
        )
    )


def project_columns(records: DataFrame, columns: Sequence[ExportColumn]) -> DataFrame:
    """Select each record's key and typed `columns`, with null for missing or unparseable values."""

    def parse_column(column: ExportColumn) -> Column:
        index_sql = (
            f"int(array_position(names, string(X'{column.header.encode().hex()}'))) - 1"
        )
        text = expr(null_if_missing(f"get(fields, {index_sql})"))
        parser = _TIME_PARSERS.get(column.kind)
        return (parser(text) if parser else text.try_cast(column.kind)).alias(
            column.name
        )

    header_names = expr(f"transform(header, name -> {unescape_quotes('name')})")
    with_names = records.filter("record_num > 0").withColumn("names", header_names)
    return with_names.select(*RECORD_KEY_COLUMNS, *map(parse_column, columns))
