"""Tweet ingestion from CSV exports and live feed updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, inline, lit, struct

from penprint.jobs.archive import Archive
from penprint.jobs.ingest import load_all_columns, load_exports
from penprint.plans import inputs
from penprint.sources import exports
from penprint.sources.store import Table, write_table
from penprint.sources.tables import read_table
from penprint.sources.workspace import make_unique_path

_CELL_TYPES = ("boolean", "bigint", "double", "string")


def _read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.read_records(spark, inputs.create_export_folder(spark, data_dir))


def _create_archive(spark: SparkSession, data_dir: str) -> Archive:
    archive = Archive(spark, make_unique_path(spark, "archive"))
    archive.create(read_table(spark, data_dir, "tweets"))
    return archive


def read_tweets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV export record into the tweet schema, regardless of file layout."""
    return exports.select_tweets(
        exports.parse_records(_read_export_records(spark, data_dir))
    ).drop("file_name")


def read_tweets_csv_by_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports by input split so that no task has to hold a whole file."""
    records = exports.read_records(
        spark, inputs.create_export_folder(spark, data_dir), whole_file_bytes=0
    )
    return exports.select_tweets(exports.parse_records(records)).drop("file_name")


def csv_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return CSV errors: missing columns, wrong field counts and unparseable values."""
    errors = exports.select_validation_errors(
        exports.parse_records(_read_export_records(spark, data_dir))
    )
    return write_table(errors, make_unique_path(spark, "problems")).drop("file_name")


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's data type from all of its values."""
    return exports.infer_column_types(_read_export_records(spark, data_dir))


def load_clean_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into the cleaned, numbered table used by downstream analyses."""
    return load_exports(
        spark,
        inputs.create_export_folder(spark, data_dir),
        make_unique_path(spark, "load"),
    )


def load_csv_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all export columns to a typed table and return it unpivoted to one row per cell."""
    export_dir = inputs.create_export_folder(spark, data_dir)
    table, columns = load_all_columns(
        spark, export_dir, make_unique_path(spark, "all-columns")
    )

    def build_cell(header: str, data_type: str, value: Column | None) -> Column:
        value_fields = [
            lit(value if cell_type == data_type else None)
            .cast(cell_type)
            .alias(f"as_{cell_type}")
            for cell_type in _CELL_TYPES
        ]
        metadata_fields = lit(header).alias("column_name"), lit(data_type).alias(
            "data_type"
        )
        return struct(*metadata_fields, *value_fields)

    renamed_df = table.toDF(
        *exports.RECORD_KEY_COLUMNS, *(f"value_{i}" for i in range(len(columns)))
    )
    value_columns = zip(columns, renamed_df.drop(*exports.RECORD_KEY_COLUMNS).dtypes)
    cells = [
        build_cell(column.header, dtype, col(name))
        for column, (name, dtype) in value_columns
    ]
    cell_array = array(*cells) if cells else array_repeat(build_cell("", "", None), 0)
    return renamed_df.select("file_id", "record_num", inline(cell_array))


def csv_dates_and_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the values of columns that hold only dates or timestamps in their export."""
    output_dir = make_unique_path(spark, "typed-times")
    load_all_columns(
        spark,
        inputs.create_export_folder(spark, data_dir),
        output_dir,
        infer_times=True,
    )
    return Table(spark, f"{output_dir}/times").read().drop("file_name")


def merge_feed_into_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected tweets into the archive and return the merged table."""
    archive = _create_archive(spark, data_dir)
    archive.merge(read_table(spark, data_dir, "tweet_feed"))
    return archive.tweets()


def refresh_author_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, refresh the stored author-term matrix and return new and previous counts."""
    archive = _create_archive(spark, data_dir)
    archive.count_terms(inputs.build_clean_term_config(spark, data_dir))
    previous_counts = archive.matrix().withColumnRenamed("n", "n_before")
    archive.merge(read_table(spark, data_dir, "tweet_feed"))
    archive.refresh_matrix()
    return (
        archive.matrix()
        .join(previous_counts, ["author", "term"], "left")
        .fillna(0, "n_before")
    )
