"""Pivot cross-tabulations and matrix blocks to wide format, with one column per level or term.

Each column adds a node to the query plan, so the column count must be bounded. Wider tables are
split into pages, each with all rows and a subset of the columns.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, concat_ws, lit, nvl, struct

from penprint.functions.names import unique_column_names, quote_identifier
from penprint.operators.numbering import number_rows
from penprint.sources.store import Table, write_table

COLUMNS_PER_PAGE = 500
ROW_LABELS = ["row_num", "row_name"]
_LINES_SCHEMA = "row_num long, row_name string, header string, cells string"


def to_wide(
    cells: DataFrame,
    rows: str,
    columns: str,
    value: str = "n",
    row_order: str | None = None,
    column_order: str | None = None,
) -> Iterator[DataFrame]:
    """Pivot a stored long-format table into pages of row_num, row_name and one column per label.

    `rows` and `columns` name the label columns. Each axis is sorted by its order column if given,
    otherwise by label. Duplicate cells are summed and missing cells are 0. A cell with one null
    label is not counted, but its other label still gets a row or column. No pages are yielded if
    there are no column labels.

    Labels are compared exactly, but Spark column names are case-insensitive and cannot be empty,
    so a name may get a numeric suffix. Use `get_column_labels` to get the original labels.
    """
    cells = cells.select(
        col(quote_identifier(row_order or rows)).alias("row_place"),
        col(quote_identifier(rows)).cast("string").alias("row_name"),
        col(quote_identifier(column_order or columns)).alias("place"),
        col(quote_identifier(columns)).cast("string").alias("label"),
        col(quote_identifier(value)).alias("value"),
    )
    level = struct(F.min("place"), "label").alias("level")
    levels = cells.dropna(subset="label").groupBy("label").agg(level)
    while True:
        page_levels = [
            row.level for row in levels.orderBy("level").take(COLUMNS_PER_PAGE)
        ]
        if page_levels:
            yield _pivot(
                cells.dropna(subset="row_name"), [level.label for level in page_levels]
            )
        if len(page_levels) < COLUMNS_PER_PAGE:
            return
        last_level = struct(*map(lit, page_levels[-1])).cast(
            levels.schema["level"].dataType
        )
        levels = levels.filter(col("level") > last_level)


def _pivot(cells: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Pivot one page. Other pages' cells map to the unused index 0, so every row is retained."""
    indices = range(1, len(labels) + 1)
    indexed = cells.withColumn("number", array_position(lit(labels), col("label")))
    pivoted = (
        indexed.groupBy("row_place", "row_name")
        .pivot("number", list(indices))
        .sum("value")
    )
    value_cols = [
        nvl(str(index), lit(0)).alias(name, metadata={"label": label})
        for index, name, label in zip(
            indices, unique_column_names(labels, ROW_LABELS), labels
        )
    ]
    return number_rows(pivoted, ["row_place", "row_name"], "row_num").select(
        *ROW_LABELS, *value_cols
    )


def get_column_labels(page: DataFrame) -> list[str]:
    """Return a page's original column labels, which are preserved across writes and reads."""
    return [field.metadata["label"] for field in page.schema[len(ROW_LABELS) :]]


def write_wide(
    cells: DataFrame, path: str, *labels: str, **options: str
) -> list[DataFrame]:
    """Write the pages from `to_wide` under `path`, then read them back and return them."""
    spark, versions = cells.sparkSession, []
    for page_num, page in enumerate(to_wide(cells, *labels, **options), start=1):
        table = Table(spark, f"{path}/page_{page_num}")
        table.replace(page)
        versions.append(table.version)
    # Write the manifest last so that readers never mix pages from different runs.
    write_table(
        spark.range(0, numPartitions=1), f"{path}/contents", {"versions": versions}
    )
    return read_wide(spark, path)


def read_wide(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read the pages from the last completed `write_wide` run."""
    versions = Table(spark, f"{path}/contents").properties()["versions"]
    return [
        Table(spark, f"{path}/page_{i}").read(v)
        for i, v in enumerate(versions, start=1)
    ]


def to_csv_lines(spark: SparkSession, pages: Sequence[DataFrame]) -> DataFrame:
    """Join the pages and return the row labels with `header` and `cells` as CSV strings."""
    if not pages:
        return spark.createDataFrame([], _LINES_SCHEMA)

    def concat_cells(page: DataFrame) -> Column:
        names = page.columns[len(ROW_LABELS) :]
        return concat_ws(
            ",", *(col(quote_identifier(name)).cast("string") for name in names)
        )

    labels = (
        label.replace('"', '""') for page in pages for label in get_column_labels(page)
    )
    header = lit(",".join(f'"{label}"' for label in labels))
    parts = [
        page.select(*ROW_LABELS, concat_cells(page).alias(str(i)))
        for i, page in enumerate(pages)
    ]
    joined = reduce(lambda left, right: left.join(right, ROW_LABELS), parts)
    return joined.select(
        *ROW_LABELS, header.alias("header"), concat_cells(joined).alias("cells")
    )
