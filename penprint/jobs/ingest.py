"""Jobs that ingest a directory of CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from penprint.operators.corpus import clean_tweets, number_records
from penprint.session import run_concurrently
from penprint.sources import exports
from penprint.sources.export_times import parse_time_fields, explode_time_cells
from penprint.sources.store import write_table
from penprint.sources.workspace import scratch_tables


def load_exports(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write and return the numbered `clean_tweets`, and write validation errors to `problems`.

    No records are dropped: unparseable values become null and are reported in `problems`.
    """

    def write_clean_tweets(parsed: DataFrame) -> DataFrame:
        cleaned = clean_tweets(
            number_records(exports.select_tweets(parsed)), ["tweet_num"]
        )
        return write_table(cleaned, f"{output_dir}/clean_tweets")

    with scratch_tables(spark, "parsed-exports") as stage:
        parsed = stage(exports.parse_records(exports.read_records(spark, input_dir)))
        tweets, _ = run_concurrently(
            spark,
            lambda: write_clean_tweets(parsed),
            lambda: write_table(
                exports.select_validation_errors(parsed), f"{output_dir}/problems"
            ),
        )
    return tweets


def load_all_columns(
    spark: SparkSession, input_dir: str, output_dir: str, infer_times: bool = False
) -> tuple[DataFrame, list[exports.ExportColumn]]:
    """Write `records` with the merged schema of all exports, inferring types that fit every value.

    Return the table and its column definitions, which are also stored in the table properties.

    With `infer_times`, date and timestamp types are also inferred. One invalid value in any export
    still makes a column fall back to string, so the `times` table holds the per-file results.
    """
    records = exports.read_records(spark, input_dir)
    columns = exports.infer_columns(records, infer_times)
    if infer_times:
        with scratch_tables(spark, "export-times") as stage:
            write_table(
                explode_time_cells(stage(parse_time_fields(records))),
                f"{output_dir}/times",
            )
    properties = {"columns": [column._asdict() for column in columns]}
    typed_records = exports.project_columns(records, columns)
    return write_table(typed_records, f"{output_dir}/records", properties), columns
