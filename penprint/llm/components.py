"""Connected components of an edge list, using randomised contraction.

Each node is mapped to whichever of itself and its neighbours has the lowest random priority, and
the resulting smaller graph is contracted recursively. See Bögeholz, Brand and Todor,
In-database connected component analysis, 2020. The expected number of steps is logarithmic, and
star graphs take just one. Each step is a partial aggregate and two joins, so a high-degree node
does not overload any task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from penprint.sources.workspace import Materializer

_ROWS_PER_FILE = 200_000


def draw(node_col: str, step: int = 0) -> str:
    """Return SQL for a node's pseudorandom 64-bit priority in `step`, which is unique per node."""
    return f"xxhash64({step}, {node_col})"


def estimate_file_count(materialized_df: DataFrame) -> int:
    """Estimate the file count for a numeric table with up to about as many rows as the input.

    The edge list shrinks with every step, so one file per shuffle partition would soon be mostly
    overhead.
    """
    parallelism = materialized_df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, materialized_df.count() // _ROWS_PER_FILE)


def connected_components(
    edge_list: DataFrame, store: Materializer, step: int = 0
) -> DataFrame:
    """Return (node, root) for every node with an edge. The root is the component's representative.

    `edge_list` is a materialized table with two node columns. Duplicate edges, self-loops and
    nulls are ignored.
    """
    edges = edge_list.toDF("a", "b").filter("a != b")
    n_files = estimate_file_count(edge_list)
    min_endpoint = f"if({draw('a', step)} < {draw('b', step)}, a, b)"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS root"
    )
    min_root = expr(f"min_by(root, {draw('root', step)}) AS root")
    roots = store(endpoints.groupBy("node").agg(min_root).coalesce(n_files))

    relabelled = edges.join(roots.toDF("a", "new_a"), "a").join(
        roots.toDF("b", "new_b"), "b"
    )
    root_edges = relabelled.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    contracted = store(root_edges.filter("a != b").distinct().coalesce(n_files))
    if contracted.isEmpty():
        return roots
    final_roots = connected_components(contracted, store, step + 1).toDF(
        "root", "final"
    )
    return roots.join(final_roots, "root", "left").selectExpr(
        "node", "coalesce(final, root) AS root"
    )
