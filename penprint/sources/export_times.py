"""Infer the date and timestamp columns of each CSV export from their values alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    inline,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from penprint.functions.times import iso_date, iso_timestamp
from penprint.operators.corpus import RECORDS_PER_BLOCK
from penprint.sources.csv_syntax import null_if_missing, unescape_quotes
from penprint.sources.exports import RECORD_KEY_COLUMNS

_NOT_A_TIME, _TIMESTAMP, _DATE = range(3)


def parse_time_fields(records: DataFrame) -> DataFrame:
    """Return each record's key, header, field type codes (`kinds`) and parsed timestamps (`times`).

    The raw text is dropped, so the result is small enough to materialize and read twice.
    """
    values = expr(
        f"transform(header, (name, place) -> {null_if_missing('get(fields, place)')})"
    )
    parsed = records.filter("record_num > 0").select(
        *RECORD_KEY_COLUMNS, "header", values.alias("values")
    )
    parsed = parsed.withColumn(
        "times", transform("values", lambda value: iso_timestamp(value))
    )
    type_codes = zip_with(
        "values",
        "times",
        lambda value, timestamp: when(
            timestamp.isNull(), when(value.isNotNull(), _NOT_A_TIME)
        )
        .when(iso_date(value).isNull(), _TIMESTAMP)
        .otherwise(_DATE),
    )
    return parsed.withColumn("kinds", type_codes).drop("values")


def explode_time_cells(parsed: DataFrame) -> DataFrame:
    """Explode `parse_time_fields` output into one row per record and date or timestamp column.

    A column qualifies if it holds only dates or timestamps within its file. data_type is `date` if
    all its values are dates, and `timestamp` otherwise. The value goes in as_date or as_timestamp
    accordingly; both are null if it is missing.
    """
    parsed = parsed.withColumn("block", floor(col("record_num") / RECORDS_PER_BLOCK))
    cells = parsed.select(
        "file_name", "block", posexplode("kinds").alias("place", "kind")
    )
    column_types = cells.groupBy("file_name", "place").agg(
        F.min("kind").alias("kind"), F.max("block").alias("last_block")
    )
    # Replicate the inferred types for each block of records, so no file becomes a hot join key.
    time_columns = (
        column_types.filter(col("kind") > _NOT_A_TIME)
        .groupBy("file_name")
        .agg(
            collect_list(struct("place", "kind")).alias("columns"),
            expr("explode(sequence(0, max(last_block))) AS block"),
        )
    )
    time_cells = parsed.join(time_columns, ["file_name", "block"]).select(
        "*", inline("columns")
    )
    return time_cells.selectExpr(
        *RECORD_KEY_COLUMNS,
        f"{unescape_quotes('header[place]')} AS column_name",
        f"if(kind = {_DATE}, 'date', 'timestamp') AS data_type",
        f"if(kind = {_DATE}, date(times[place]), NULL) AS as_date",
        f"if(kind = {_DATE}, NULL, times[place]) AS as_timestamp",
    )
