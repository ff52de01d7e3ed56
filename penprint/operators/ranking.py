"""Top-k ranking and helpers for combining reports into one DataFrame."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, row_number

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based `rank`. Only `k` rows per task are shuffled."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("rank", rank)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank`.

    Spark applies the limit in every task before the shuffle, for `k` up to
    spark.sql.optimizer.windowGroupLimitThreshold, so a hot key shuffles only `k` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group. A hot key shuffles only one row per task."""
    row_num = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_place", row_num).filter(col("_place") == 1).drop("_place")


def fill_missing_names(
    report: DataFrame, name_col: str, names: Iterable[str]
) -> DataFrame:
    """Return the report row for each of `names`, filling in nulls for missing names."""
    names_df = report.sparkSession.createDataFrame(pa.table({name_col: list(names)}))
    return names_df.join(broadcast(report), name_col, "left")


def union_with_labels(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending each one's key as `label_col`."""
    labeled_dfs = [
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)
