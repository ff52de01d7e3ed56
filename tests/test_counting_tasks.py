"""Check that term counting scales to larger inputs with more tasks rather than larger ones."""

from penprint.operators import matrix
from penprint.plans import matrices, matrices_sql
from penprint.sources import files, tables
from tests.compare import assert_matches_sql

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def test_dtm_shapes_partition_count_scales_with_input_size(
    spark, awkward_dir, monkeypatch
):
    n_tasks = 2 * max(spark.sparkContext.defaultParallelism, 8)
    original_setting = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    input_bytes = files.get_size_in_bytes(spark, f"{awkward_dir}/tweets.parquet")
    monkeypatch.setattr(tables, "COUNTED_BYTES_PER_TASK", input_bytes / (n_tasks - 0.5))
    original_sums_of_rows = matrix.sums_of_rows
    partition_counts = []

    def spy_sums_of_rows(df):
        partition_counts.append(
            (df.rdd.getNumPartitions(), int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)))
        )
        return original_sums_of_rows(df)

    monkeypatch.setattr(matrix, "sums_of_rows", spy_sums_of_rows)
    shapes = matrices.dtm_shapes(spark, awkward_dir)
    assert_matches_sql(shapes, matrices_sql.MATRIX_SHAPES, awkward_dir)
    assert (
        partition_counts == [(n_tasks, n_tasks)]
        and spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == original_setting
    )
