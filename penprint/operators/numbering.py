"""Gapless row numbers and running totals that never move a whole table or group to one partition.

Each operator range-partitions the rows, accumulates within each range in parallel, and adds the
total of the preceding ranges as an offset.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from penprint.functions.arrays import literal_array
from penprint.operators.ranking import Order
from penprint.sources.workspace import materialize

_RANGES_PER_TASK = 4
# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def range_count(spark: SparkSession) -> int:
    """Return the number of ranges needed to balance load across shuffle tasks."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _RANGES_PER_TASK * max(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    )


def _range_offset(df: DataFrame, range_id: Column, value: Column) -> Column:
    """Return the sum of `value` over all preceding ranges. Collects one row per range."""
    totals_by_range = dict(df.groupBy(range_id).agg(F.sum(value)).collect())
    ordered_totals = (
        totals_by_range.get(i, 0) for i in range(max(totals_by_range, default=0))
    )
    return literal_array(accumulate(ordered_totals, initial=0), "long")[
        range_id.cast("int")
    ]


def _cumulative_sum(value: Column, partition_cols: Order, order: Order) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def running_total(
    df: DataFrame, range_id: Column, order: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of `value`, including the current row.

    `range_id` must be a small, 0-based integer that is non-decreasing in `order`.
    """
    offset = _range_offset(df, range_id, value)
    return df.withColumn(output_col, offset + _cumulative_sum(value, [range_id], order))


def running_total_by_key(
    df: DataFrame, order: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add a `running_total` where the first sort column is numeric, non-null and nearly unique.

    Range boundaries are quantiles of that column, so the other columns are read only once.
    """
    n_ranges = range_count(df.sparkSession)
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    bounds = sorted(
        set(df.approxQuantile(order[0], probabilities, 0.25 / n_ranges))
    ) or [0.0]
    splits = [float("-inf"), *bounds, float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=order[0], outputCol="_range"
    ).transform(df)
    return running_total(
        bucketed, col("_range").cast("int"), order, value, output_col
    ).drop("_range")


def number_by_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add 1-based row numbers ordered by a unique numeric key."""
    return running_total_by_key(df, [key], lit(1), output_col)


def _sorted_with_ids(df: DataFrame, order: Order) -> DataFrame:
    """Sort, add ids and materialize, since sampled partition bounds can vary between actions."""
    return materialize(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )


def number_rows(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add row numbers for any sort order without ties. The result is materialized."""
    sorted_df = _sorted_with_ids(df, order)
    offset = _range_offset(sorted_df, shiftright("_id", _ROW_BITS), lit(1))
    index_in_partition = col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(output_col, offset + index_in_partition + start).drop(
        "_id"
    )


def running_totals(
    df: DataFrame, order: Order, values: Mapping[str, Column]
) -> DataFrame:
    """Add a `running_total` column per entry in `values`, for any sort order without ties."""
    sorted_df = _sorted_with_ids(df, order).withColumn(
        "_range", shiftright("_id", _ROW_BITS)
    )
    range_id = col("_range")
    totals = {
        name: _range_offset(sorted_df, range_id, value)
        + _cumulative_sum(value, [range_id], ["_id"])
        for name, value in values.items()
    }
    return sorted_df.withColumns(totals).drop("_id", "_range")


def running_total_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    range_id: Column,
    order: Order,
    value: Column,
    output_col: str,
    total_name: str | None = None,
) -> DataFrame:
    """Add a `running_total` per group, for any number of groups. Group keys must be non-null.

    `range_id` splits skewed groups and must be non-decreasing in `order`. If `total_name` is set,
    the group total is also added under that name.
    """
    df = df.withColumn("_range", range_id)
    range_totals = df.groupBy(*group_cols, "_range").agg(F.sum(value).alias("_amount"))
    window_cols = {
        "_before": _cumulative_sum(col("_amount"), group_cols, ["_range"])
        - col("_amount")
    }
    if total_name:
        window_cols[total_name] = F.sum("_amount").over(Window.partitionBy(*group_cols))
    partition_cols = [*group_cols, "_range"]
    return (
        df.join(range_totals.withColumns(window_cols).drop("_amount"), partition_cols)
        .withColumn(
            output_col, col("_before") + _cumulative_sum(value, partition_cols, order)
        )
        .drop("_range", "_before")
    )
