"""Bounds on the objective of a linear support vector machine, from passes over one state table.

The objective is half the squared weights plus `cost` times the summed hinge loss. Any weights bound
its minimum from above. Any pulls between 0 and `cost` on the training rows, equal in sum for both
classes, bound it from below, by duality.

Good pulls come from general consensus (Boyd, Parikh, Chu, Peleato and Eckstein, Distributed
optimization and statistical learning, 2011, sections 7.2 and 8.2). Each block of rows finds its own
pulls near the agreed weights of the words that it holds, and a sum per word agrees on new weights.
The state has a row per block and word, so no vector of words is ever collected or broadcast.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, pmod, xxhash64

from penprint.functions.packing import serialize_table, deserialize_table
from penprint.models import passes
from penprint.models.features import VECTOR_COLUMNS, WordFeatures
from penprint.models.passes import SegmentSummer, quantize
from penprint.sources.workspace import cached, materialize

# The term_id under which the intercept stands among the weights.
INTERCEPT_ID = -1

_STEPS_PER_PASS = 40
_OVER_RELAXATION = 1.7
# A block is held to a word's agreed weight by this times the length of its column of counts.
_INITIAL_ADMM_PENALTY = 0.7
_WARMUP_PASSES = 3
_BLOCKS_SCHEMA = "block int, term_ids array<long>, rows binary, cells binary"
_STATE_SCHEMA = (
    "block int, term_id long, hold double, offer double, on_true double, on_false double, "
    "hinge double, pulls array<double>"
)


class Bounds(NamedTuple):
    """Some stored `weights` (term_id, weight), their objective, and a value that none can beat."""

    weights: DataFrame
    objective: float
    lower_bound: float


def tighten_bounds(
    features: WordFeatures, start: DataFrame, cost: float
) -> Iterator[Bounds]:
    """One result per pass over the training side, without end. The first is for `start` itself.

    `start` is a stored table (term_id, weight). Close the iterator to release the cached rows.
    """
    n_blocks = max(features.n_tasks, features.sizes.n_cells // passes.CELLS_PER_BLOCK)
    block = pmod(xxhash64(features.key), n_blocks).cast("int")
    rows = features.training_vectors.select(
        block.alias("block"),
        col(features.key).alias("key"),
        "label",
        "term_ids",
        "counts",
    )

    def dealt(table: DataFrame) -> DataFrame:
        return table.repartitionById(features.n_tasks, "block")

    blocks = materialize(
        dealt(rows).groupBy("block").applyInArrow(_pack_block, _BLOCKS_SCHEMA)
    )
    held = blocks.select("block", explode("term_ids").alias("term_id"))
    state = held.join(start, "term_id", "left").fillna(0.0, "weight")
    state = state.selectExpr("*", "0D AS price", "NULL::array<double> AS pulls")
    # Under names of its own, the state is no self-join of the rows that it came from.
    state = state.select(*(col(name).alias(name) for name in state.columns))
    squares = (
        start.filter(col("term_id") != INTERCEPT_ID)
        .agg(F.sum(col("weight") ** 2))
        .first()
    )
    weights = start
    penalty = (squares[0] or 0.0) / 2
    stiffness = _INITIAL_ADMM_PENALTY

    with cached(dealt(blocks.drop("term_ids")).sortWithinPartitions("block")) as rows:
        for n_passes in count(1):
            given = dealt(state.select("block", "term_id", "weight", "price", "pulls"))
            state = materialize(
                _update_consensus(_solve_blocks(rows, given, cost, stiffness))
            )
            sums = _compute_dot_products(state)
            lower_bound, disagreement = _compute_dual_bound(sums)
            bounds = Bounds(weights, penalty + cost * sums.hinge, lower_bound)
            yield bounds

            weights, penalty = (
                state.filter("is_first").select("term_id", "weight"),
                sums.ww / 2,
            )
            if n_passes >= _WARMUP_PASSES:
                stiffness *= _penalty_scale_factor(bounds, disagreement)


def _pack_block(block: pa.Table) -> pa.Table:
    """A block as one row: its ascending term_ids, and its rows and cells in the order of the key.

    A cell names its word by the `column` that it has among these term_ids.
    """
    block = block.sort_by("key")
    term_ids, counts = (pc.list_flatten(block[name]) for name in VECTOR_COLUMNS)
    held = pa.array(np.append(INTERCEPT_ID, term_ids.unique().sort()))
    rows = pa.table(
        {"label": block["label"], "size": pc.list_value_length(block["counts"])}
    )
    cells = pa.table({"column": pc.index_in(term_ids, held), "count": counts})
    packed = {
        "term_ids": [held.to_numpy()],
        "rows": [serialize_table(rows)],
        "cells": [serialize_table(cells)],
    }
    return pa.table({"block": block["block"][:1]} | packed)


def _solve_blocks(
    rows: DataFrame, state: DataFrame, cost: float, stiffness: float
) -> DataFrame:
    def solve(block: pa.Table, words: pa.Table) -> pa.Table:
        own, cells = (
            deserialize_table(block[name][0].as_buffer()) for name in ("rows", "cells")
        )
        return _solve_block(own, cells, words.sort_by("term_id"), cost, stiffness)

    return (
        rows.groupBy("block")
        .cogroup(state.groupBy("block"))
        .applyInArrow(solve, _STATE_SCHEMA)
    )


def _build_summers(
    block: pa.Table, cells: pa.Table
) -> tuple[SegmentSummer, SegmentSummer, np.ndarray]:
    """Sums over each row's words and over each word's rows, and the lengths of the columns.

    A cell is added as often as it counts, and every row has the intercept once.
    """
    rows = np.arange(len(block), dtype=np.int32).repeat(block["size"].to_numpy())
    columns = cells["column"].to_numpy()
    counts = cells["count"].to_numpy()
    squares = np.bincount(columns, np.square(counts, dtype=float))
    squares[0], every_row = len(block), np.arange(len(block), dtype=np.int32)
    rows = np.append(every_row, rows.repeat(counts))
    columns = np.append(0 * every_row, columns.repeat(counts))
    return SegmentSummer(rows, columns), SegmentSummer(columns, rows), np.sqrt(squares)


def _solve_block(
    block: pa.Table, cells: pa.Table, words: pa.Table, cost: float, stiffness: float
) -> pa.Table:
    """Improve a block's pulls, and make its `offer` for the weight of each of its `words`.

    The first of those is the intercept. Its row carries the pulls from pass to pass, and reports
    the block's hinge loss under the agreed weights.
    """
    labels = np.asarray(block["label"])
    signs = np.where(labels, 1.0, -1.0)
    over_words, over_rows, lengths = _build_summers(block, cells)

    def by_row(per_word: np.ndarray) -> np.ndarray:
        return signs * over_words(per_word)

    def by_word(per_row: np.ndarray) -> np.ndarray:
        return over_rows(signs * per_row)

    agreed = words["weight"].to_numpy()
    hold = stiffness * lengths
    centre = agreed - words["price"].to_numpy() / hold
    step = 1 / over_words(over_rows(np.ones(len(block))) / hold)
    pulls = ahead = np.array(words["pulls"][0].values or np.zeros(len(block)))
    for k in range(_STEPS_PER_PASS):
        moved = np.clip(
            ahead + step * (1 - by_row(centre + by_word(ahead) / hold)), 0, cost
        )
        pulls, ahead = moved, moved + k / (k + 3) * (moved - pulls)

    own = centre + by_word(pulls) / hold
    is_intercept = np.arange(len(words)) == 0
    sums = {
        "hold": hold,
        "offer": hold * (agreed + _OVER_RELAXATION * (own - agreed) + agreed - centre),
        "on_true": over_rows(pulls * labels),
        "on_false": over_rows(pulls * ~labels),
        "hinge": is_intercept * np.maximum(1 - by_row(agreed), 0).sum(),
    }
    carried = pa.ListArray.from_arrays(
        np.append(0, np.full(len(words), len(pulls))), pulls
    )
    keys = {name: words[name] for name in ("block", "term_id")}
    return pa.table(
        keys | {name: quantize(sums[name]) for name in sums} | {"pulls": carried}
    )


def _update_consensus(offers: DataFrame) -> DataFrame:
    """Each word's new weight and total pulls, and the `price` that each block pays for differing.

    A word has at most one row per block, however frequent it is.
    """
    word = Window.partitionBy("term_id")
    is_penalised = (col("term_id") != INTERCEPT_ID).cast("int")
    totals = {name: F.sum(name).over(word) for name in ("on_true", "on_false", "hinge")}
    totals["weight"] = F.sum("offer").over(word) / (
        F.sum("hold").over(word) + is_penalised
    )
    totals["is_first"] = col("block") == F.min("block").over(word)
    priced = offers.withColumns(totals).withColumn(
        "price", expr("offer - hold * weight")
    )
    return priced.drop("offer", "hold")


def _compute_dot_products(state: DataFrame) -> Row:
    """The loss, the total pulls, and all dot products of the weights w and the pulls t and f."""
    vectors = {"w": "weight", "t": "on_true", "f": "on_false"}
    products = [
        f"sum(if(term_id = {INTERCEPT_ID}, 0, {vectors[a]} * {vectors[b]})) AS {a}{b}"
        for a, b in ("ww", "wt", "wf", "tt", "tf", "ff")
    ]
    totals = [
        f"sum(if(term_id = {INTERCEPT_ID}, {name}, 0)) AS {name}"
        for name in vectors.values()
    ]
    return (
        state.filter("is_first")
        .selectExpr("sum(hinge) AS hinge", *totals, *products)
        .first()
    )


def _compute_dual_bound(sums: Row) -> tuple[float, float]:
    """The lower bound, once the stronger class's pulls are scaled down to the weaker one's.

    Also returns half the squared distance between the weights and those that the pulls imply.
    """
    if not (balanced := min(sums.on_true, sums.on_false)):
        return 0.0, sums.ww / 2
    t = balanced / sums.on_true
    f = balanced / sums.on_false
    implied = t * t * sums.tt - 2 * t * f * sums.tf + f * f * sums.ff
    return (
        2 * balanced - implied / 2,
        (sums.ww + implied) / 2 - t * sums.wt + f * sums.wf,
    )


def _penalty_scale_factor(bounds: Bounds, disagreement: float) -> float:
    """Loosen the blocks if the gap is nearly all disagreement, and tighten them if little is."""
    gap = bounds.objective - bounds.lower_bound
    return (
        2 / 3 if disagreement > 0.9 * gap else 3 / 2 if disagreement < 0.1 * gap else 1
    )
