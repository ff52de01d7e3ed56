"""Find connected members of candidate groups without materializing all pairs.

A similarity join first groups nodes that share an index key. Tasks then compare the members in
tiles of bounded size and return at most one link per member, which is enough to preserve
connectivity.

A group larger than one tile is split into blocks that share a few anchors. Members connected to
the same anchor need no further comparison, so a large group of near-duplicates takes linear work.
Members outside the group's largest cluster are unresolved (`is_loose`) and must be compared with
all other members, which is still linear if there are few of them. A group with many unresolved
members is oversized: its key is not selective enough, and the join has to partition it again.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from penprint.llm.components import draw, estimate_file_count
from penprint.llm.tiles import (
    block_id_sql,
    assign_to_tiles,
    assign_unresolved_pair_tiles,
    map_tiles,
    iter_candidate_pairs,
    union_clusters,
)
from penprint.sources.workspace import Materializer

BLOCK_ROWS = 128
BLOCK_BYTES = 4 << 20
N_ANCHORS = 8

# Takes the payload rows of a batch of tiles and returns a vectorized predicate that tests whether
# rows `left[i]` and `right[i]` match. `left` is sorted in ascending order.
Matcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def build_candidate_groups(
    node_keys: DataFrame, row_weight: float = 1, anchor_smallest: bool = False
) -> DataFrame:
    """Return (key, group, node, n_blocks, is_anchor) for nodes that share a key with another node.

    `node_keys` has the columns node, key and n_bytes (the node's payload size). Keys shared by
    exactly the same nodes map to the same group. Each member counts as `row_weight` rows in a block.
    Anchors are sampled at random; `anchor_smallest` also makes the smallest member an anchor.
    """
    smallest_node = "min_by(node, shiftleft(bigint(n_bytes), 32) + hash(node))"
    key_stats = node_keys.groupBy("key").agg(
        bit_xor(xxhash64("node")).alias("group"),
        count("*").alias("size"),
        F.sum("n_bytes").alias("n_bytes"),
        expr(smallest_node if anchor_smallest else "bigint(NULL)").alias("smallest"),
    )
    required_blocks = (
        f"greatest({row_weight} * size / {BLOCK_ROWS}, n_bytes / {BLOCK_BYTES})"
    )
    shared_keys = key_stats.filter("size > 1").selectExpr(
        "*", f"int(least(ceil({required_blocks}), size)) n_blocks"
    )
    # Rebalance the aggregate so that adaptive query execution can split a hot key.
    joined = node_keys.select("key", "node").join(
        shared_keys.hint("rebalance").hint("shuffle_hash"), "key"
    )
    is_anchor = (
        f"({draw('node')} / pow(2, 64) + 0.5) * size < {N_ANCHORS} OR node <=> smallest"
    )
    return joined.selectExpr(
        "key", "group", "node", "n_blocks", f"{is_anchor} AS is_anchor"
    )


def link_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, store: Materializer
) -> DataFrame:
    """Return materialized links (node, root) connecting group members that match transitively.

    `members` comes from `build_candidate_groups`. `payloads` is a materialized table with node,
    n_bytes and the columns that `matcher` reads. Oversized groups take quadratic work here.
    """
    return link_groups_bounded(members, payloads, matcher, store, math.inf)[0]


def link_groups_bounded(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    store: Materializer,
    max_unresolved_blocks: float,
) -> tuple[DataFrame, DataFrame | None]:
    """Link members like `link_groups` in linear work, leaving oversized groups partially linked.

    A group is oversized if its unresolved members fill more than `max_unresolved_blocks` blocks.
    Also returns the members (group, node) of those groups, or None if there are none.
    """
    block_ids = (
        f"if(is_anchor, sequence(0, n_blocks - 1), array({block_id_sql('n_blocks')}))"
    )
    n_blocks_if_primary = expr(f"if(a = {block_id_sql('n_blocks')}, n_blocks, 0)")
    tiled = assign_to_tiles(join_payloads(members, payloads), block_ids).withColumn(
        "n_blocks", n_blocks_if_primary
    )
    links = store(_link_tiles(tiled, matcher))

    multi_block_links = links.filter("n_blocks > 1")
    n_files = estimate_file_count(links)
    oversized_members = None
    cluster_sizes = multi_block_links.groupBy("group", "n_blocks", "root").agg(
        count("*").alias("size")
    )
    unresolved_groups = cluster_sizes.groupBy("group", "n_blocks").agg(
        expr("max(struct(size, root)).root AS largest"),
        expr("int(ceil(n_blocks * (1 - max(size) / sum(size)))) AS n_loose_blocks"),
    )
    unresolved_groups = store(
        unresolved_groups.filter("n_loose_blocks > 0").coalesce(n_files)
    )
    min_blocks, max_blocks = unresolved_groups.agg(
        F.min("n_loose_blocks"), F.max("n_loose_blocks")
    ).first()
    flagged = multi_block_links.join(unresolved_groups, ["group", "n_blocks"])
    flagged = flagged.withColumn("is_loose", col("root") != col("largest"))
    if min_blocks and min_blocks <= max_unresolved_blocks:
        eligible_members = join_payloads(
            flagged.filter(col("n_loose_blocks") <= max_unresolved_blocks), payloads
        )
        tiled = assign_unresolved_pair_tiles(eligible_members).withColumn(
            "n_blocks", lit(0)
        )
        links = links.union(_link_tiles(tiled, matcher))
    if max_blocks and max_blocks > max_unresolved_blocks:
        oversized_members = flagged.filter(
            col("n_loose_blocks") > max_unresolved_blocks
        ).select("group", "node")
    links = links.select("node", "root").filter("node != root").distinct()
    return store(links.coalesce(n_files)), oversized_members


def join_payloads(members: DataFrame, payloads: DataFrame) -> DataFrame:
    """Deduplicate members and join payloads in one shuffle. A node has at most one group per key."""
    membership = struct(*members.drop("node", "key").columns)
    node_memberships = members.groupBy("node").agg(
        collect_set(membership).alias("memberships")
    )
    return (
        node_memberships.join(payloads, "node")
        .select("*", inline("memberships"))
        .drop("memberships")
    )


def _link_tiles(tiled: DataFrame, matcher: Matcher) -> DataFrame:
    """Link each member to its root, the first row of its cluster in the tile.

    Rows use the same pseudorandom order in every group, so overlapping groups return mostly the
    same links. A root's own row is returned only if its n_blocks exceeds 1, which holds for exactly
    one row per member of a multi-block group.
    """
    schema = "group long, n_blocks int, node long, root long"
    return map_tiles(tiled, partial(_link_rows, matcher), schema, expr(draw("node")))


def _link_rows(matcher: Matcher, rows: pa.RecordBatch) -> pa.RecordBatch:
    match_pairs = matcher(rows)
    roots = np.arange(len(rows))
    for left, right in iter_candidate_pairs(rows):
        roots_differ = roots[left] != roots[right]
        left = left[roots_differ]
        right = right[roots_differ]
        is_match = match_pairs(left, right)
        roots = union_clusters(roots, left[is_match], right[is_match])
    links = rows.select(["group", "n_blocks", "node"])
    links = links.append_column("root", rows["node"].take(roots))
    return links.filter(
        (roots != np.arange(len(rows))) | (rows["n_blocks"].to_numpy() > 1)
    )
