"""Data profiling: column types, null counts, value counts and cross-tabulations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
)

from penprint.functions.arrays import literal_array
from penprint.operators.numbering import number_rows
from penprint.sources.workspace import materialize

LEVELS_PER_PAGE = 1_000
_CELL_KEY = ["report", "value_a", "value_b"]


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and null count, in a single scan."""
    names, data_types = (
        literal_array(values, "string") for values in zip(*rows.dtypes)
    )
    non_null_counts = array(*[count(rows[i]) for i in range(len(rows.columns))])
    counts = rows.agg(count("*").alias("n_rows"), non_null_counts.alias("filled"))
    col_index = col("place")
    return counts.select(
        "n_rows", posexplode("filled").alias("place", "n_filled")
    ).select(
        (col_index + 1).alias("position"),
        names[col_index].alias("column_name"),
        data_types[col_index].alias("data_type"),
        "n_rows",
        (col("n_rows") - col("n_filled")).alias("n_null"),
    )


def count_cells(rows: DataFrame, reports: Mapping[str, Sequence[Column]]) -> DataFrame:
    """Materialize observed counts (report, value_a, value_b, n), including nulls, in one scan."""

    def build_cell_key(
        report: str, value_a: Column, value_b: Column | None = None
    ) -> Column:
        return struct(
            lit(report).alias("report"),
            value_a.cast("string").alias("value_a"),
            lit(value_b).cast("string").alias("value_b"),
        )

    cells = rows.select(
        inline(array(*[build_cell_key(name, *cols) for name, cols in reports.items()]))
    )
    return materialize(cells.groupBy(*_CELL_KEY).agg(count("*").alias("n")))


def frequency_tables(
    rows: DataFrame, reports: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return ranked counts (report, rank, value_a, value_b, n) for several reports in one scan.

    A one-column report counts the rows per distinct value. A two-column report is a
    cross-tabulation that includes zero-count cells. Rows with a null value are not counted.
    """
    counts = count_cells(rows, reports)
    is_one_way = col("report").isin(
        [name for name, cols in reports.items() if len(cols) == 1]
    )
    is_complete = col("value_a").isNotNull() & (is_one_way | col("value_b").isNotNull())
    zero_filled = counts.filter(is_complete).unionByName(_empty_cells(counts))
    return _rank_in_reports(zero_filled.groupBy(*_CELL_KEY).agg(F.sum("n").alias("n")))


def _empty_cells(counts: DataFrame) -> DataFrame:
    """Generate every cell of each cross-tabulation, with n = 0.

    The levels of value_b are hashed into pages of bounded size, and each level of value_a is
    equi-joined to every page, so neither set of levels has to fit on a single node.
    """
    levels_a, levels_b = (
        counts.select("report", name).dropna().distinct() for name in _CELL_KEY[1:]
    )
    n_pages = levels_b.count() // LEVELS_PER_PAGE + 1
    page = pmod(F.hash("value_b"), lit(n_pages)).alias("page")
    pages = levels_b.groupBy("report", page).agg(
        collect_list("value_b").alias("levels")
    )
    return (
        levels_a.withColumn("page", explode(sequence(lit(0), lit(n_pages - 1))))
        .join(pages, ["report", "page"])
        .select(
            "report", "value_a", explode("levels").alias("value_b"), lit(0).alias("n")
        )
    )


def _rank_in_reports(counts: DataFrame) -> DataFrame:
    numbered = number_rows(counts, ["report", desc("n"), "value_a", "value_b"], "line")
    report_offsets = numbered.groupBy("report").agg(F.min("line").alias("first_line"))
    rank = col("line") - col("first_line") + 1
    return numbered.join(broadcast(report_offsets), "report").select(
        "report", rank.alias("rank"), "value_a", "value_b", "n"
    )
