"""Score texts with an ensemble of decision trees over term counts."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    lit,
    posexplode_outer,
)

from penprint.functions.preparation import TextPreprocessor
from penprint.models.base import Classifier, Combiner, other_columns
from penprint.models.features import VECTOR_COLUMNS
from penprint.models.passes import sum_by_key, flatten_vectors, partial_sums

# A split condition tests whether a text contains a term at least min_count times. It is encoded as
# one integer: term_id * COUNT_RANGE + min_count.
COUNT_RANGE = 1 << 31

# Maps each split condition to the indices of the rows that satisfy it.
RowsByCondition = Mapping[int, np.ndarray]

_NODES_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "term": pa.string(),
        "threshold": pa.float64(),
        "leaf_value": pa.float64(),
    }
)


class Tree(NamedTuple):
    """A decision tree stored as a sequence of (leaf, condition) splits.

    All rows start in leaf 0, and split i moves its leaf's matching rows to leaf i + 1. Few texts
    contain any given term, so each split touches few rows.
    """

    splits: Sequence[tuple[int, int]]
    values: Sequence[float] = ()

    def leaves(self, matches: RowsByCondition, n_rows: int) -> np.ndarray:
        """Return the leaf index of each row."""
        leaves, reached = np.zeros(n_rows, np.uint16), {0}
        for new_leaf, (leaf, condition) in enumerate(self.splits, start=1):
            if leaf in reached and (rows := matches.get(condition)) is not None:
                leaves[rows[leaves.take(rows) == leaf]] = new_leaf
                reached.add(new_leaf)
        return leaves

    def outputs(self, matches: RowsByCondition, n_rows: int) -> np.ndarray:
        """Return the tree's contribution to each row's margin."""
        if not any(condition in matches for leaf, condition in self.splits if not leaf):
            return np.full(n_rows, self.values[0])
        return np.array(self.values).take(self.leaves(matches, n_rows))

    def nodes(self) -> tuple[list[int], list[int]]:
        """Return split and leaf node ids. The root is 1; k has children 2k (no), 2k + 1 (yes)."""
        split_nodes, leaf_nodes = [], [1]
        for leaf, _ in self.splits:
            split_nodes.append(leaf_nodes[leaf])
            leaf_nodes[leaf] *= 2
            leaf_nodes.append(leaf_nodes[leaf] + 1)
        return split_nodes, leaf_nodes


def get_split_conditions(trees: Iterable[Tree]) -> list[int]:
    """Return the distinct split conditions of the trees, sorted."""
    return sorted({condition for tree in trees for _, condition in tree.splits})


def sum_tree_outputs(
    trees: Iterable[Tree], base_margin: float, matches: RowsByCondition, n_rows: int
) -> np.ndarray:
    """Return each row's margin: `base_margin` plus the outputs of all trees."""
    return base_margin + sum(
        (tree.outputs(matches, n_rows) for tree in trees), np.zeros(n_rows)
    )


def _evaluate_conditions(
    conditions: Sequence[int],
    rows: np.ndarray,
    term_ids: np.ndarray,
    counts: np.ndarray,
) -> RowsByCondition:
    relevant_cells = np.flatnonzero(
        np.isin(term_ids, np.array(conditions, np.int64) // COUNT_RANGE)
    )
    order = relevant_cells[term_ids[relevant_cells].argsort()]
    rows = rows[order]
    term_ids = term_ids[order]
    counts = counts[order]
    matches = {}
    for condition in conditions:
        term_id, min_count = divmod(condition, COUNT_RANGE)
        column = slice(*term_ids.searchsorted([term_id, term_id + 1]))
        matches[condition] = rows[column][counts[column] >= min_count]
    return matches


def _apply_trees_to_vectors(
    trees: Sequence[Tree],
    compute_result: Callable[[RowsByCondition, int], pa.Array],
    data_type: str,
) -> Column:
    conditions = get_split_conditions(trees)

    @arrow_udf(data_type)
    def apply_trees(term_ids: pa.Array, counts: pa.Array) -> pa.Array:
        return compute_result(
            _evaluate_conditions(conditions, *flatten_vectors(term_ids, counts)),
            len(counts),
        )

    return apply_trees(*VECTOR_COLUMNS)


def vector_outputs(trees: Sequence[Tree]) -> Column:
    """Return a column of the trees' total margin contribution, from term_ids and counts."""
    return _apply_trees_to_vectors(
        trees, lambda *args: pa.array(sum_tree_outputs(trees, 0.0, *args)), "double"
    )


class BoostedTrees(Classifier):
    """A tree ensemble whose outputs sum to the log-odds of the positive class.

    The size of the trees and of `term_ids`, the terms they split on, is bounded by the number and
    depth of the trees. Both are shipped in the task closure, so scoring needs no join or shuffle.
    """

    kind = "boosted_trees"

    def __init__(
        self,
        preparation: TextPreprocessor,
        vocabulary: DataFrame,
        intercept: float,
        trees: Sequence[Sequence],
        term_ids: Mapping[str, int],
    ):
        self.preparation = preparation
        self.vocabulary = vocabulary
        self.intercept = intercept
        self.trees = [Tree(*tree) for tree in trees]
        self.term_ids = term_ids

    def _margins(self, documents: DataFrame) -> DataFrame:
        trees = self.trees
        intercept = self.intercept
        term_ids = self.term_ids

        @arrow_udf("double")
        def apply_trees(texts: pa.Array) -> pa.Array:
            term_indices = pc.index_in(
                texts.flatten(), pa.array(list(term_ids), pa.string())
            )
            rows = (
                texts.value_parent_indices().filter(term_indices.is_valid()).to_numpy()
            )
            ids = np.fromiter(term_ids.values(), np.int64)[
                term_indices.drop_null().to_numpy()
            ]
            cells, counts = np.unique(ids * len(texts) + rows, return_counts=True)
            ids, rows = np.divmod(cells, len(texts))
            matches = _evaluate_conditions(
                get_split_conditions(trees), rows, ids, counts
            )
            return pa.array(sum_tree_outputs(trees, intercept, matches, len(texts)))

        margin = apply_trees(self.preparation.terms()).alias("margin")
        return documents.select(*other_columns(documents), margin)

    def predict_vectors(self, vectors: DataFrame) -> DataFrame:
        """Like `predict`, but for vectors from the features that the trees were fitted on."""
        margin = self.intercept + vector_outputs(self.trees)
        return self.decide(vectors.withColumn("margin", margin).drop(*VECTOR_COLUMNS))

    def staged_predictions(self, vectors: DataFrame) -> DataFrame:
        """Explode each vector into one row per boosting stage, with n_trees and predict_label."""
        trees, intercept = self.trees, self.intercept

        def predict_stages(matches: RowsByCondition, n: int) -> pa.Array:
            outputs = np.cumsum([tree.outputs(matches, n) for tree in trees], axis=0)
            is_true = intercept + outputs.T > 0
            return pa.ListArray.from_arrays(
                np.arange(n + 1) * len(trees), is_true.ravel()
            )

        stages = posexplode_outer(
            _apply_trees_to_vectors(trees, predict_stages, "array<boolean>")
        )
        staged = vectors.select("*", stages.alias("pos", "predict_label"))
        return staged.withColumn("n_trees", col("pos") + 1).drop("pos", *VECTOR_COLUMNS)

    def describe(self, vectors: DataFrame) -> DataFrame:
        """Return one row per `tree` and `node`, with n_rows and n_true of `vectors` reaching it.

        Split nodes have a `term` and a `threshold`, the largest count routed to the even child.
        Leaf nodes have a leaf_value.
        """
        trees = self.trees
        conditions = get_split_conditions(self.trees)

        def count_leaf_rows(block: pa.RecordBatch) -> pa.RecordBatch:
            matches = _evaluate_conditions(
                conditions, *flatten_vectors(block["term_ids"], block["counts"])
            )
            parts = []
            for tree_id, tree in enumerate(trees, start=1):
                leaves, nodes = tree.leaves(matches, len(block)), tree.nodes()[1]
                subsets = leaves, leaves[np.asarray(block["label"])]
                leaf_counts = [
                    np.bincount(subset, minlength=len(nodes)) for subset in subsets
                ]
                parts.append((np.full(len(nodes), tree_id), nodes, *leaf_counts))
            columns = [np.concatenate(column) for column in zip(*parts)]
            return pa.record_batch(columns, names=["tree", "leaf", "n_rows", "n_true"])

        sums = partial_sums(
            vectors, count_leaf_rows, "tree long, leaf long, n_rows long, n_true long"
        )
        path = expr(
            "transform(sequence(0, length(bin(leaf)) - 1), up -> shiftright(leaf, up))"
        )
        node_counts = sum_by_key(
            sums.withColumn("node", explode(path)).drop("leaf"), ["tree", "node"]
        )
        nodes = pa.Table.from_pylist(list(self._nodes()), _NODES_SCHEMA)
        nodes_df = vectors.sparkSession.createDataFrame(nodes)
        return nodes_df.join(node_counts, ["tree", "node"], "left").fillna(
            0, ["n_rows", "n_true"]
        )

    def _nodes(self) -> Iterator[dict]:
        terms = {term_id: term for term, term_id in self.term_ids.items()}
        for tree_id, tree in enumerate(self.trees, start=1):
            split_nodes, leaf_nodes = tree.nodes()
            for node, (_, condition) in zip(split_nodes, tree.splits):
                term_id, min_count = divmod(condition, COUNT_RANGE)
                yield {
                    "tree": tree_id,
                    "node": node,
                    "term": terms[term_id],
                    "threshold": min_count - 1,
                }
            for node, value in zip(leaf_nodes, tree.values):
                yield {"tree": tree_id, "node": node, "leaf_value": value}

    def term_inputs(self, terms: DataFrame) -> DataFrame:
        split_terms = pa.table(
            [list(self.term_ids), list(self.term_ids.values())],
            schema=pa.schema({"term": pa.string(), "slot": pa.int64()}),
        )
        slots = broadcast(terms.sparkSession.createDataFrame(split_terms))
        return terms.join(slots, "term").withColumn("value", lit(1.0))

    def combiner(self) -> Combiner:
        trees = self.trees
        intercept = self.intercept
        conditions = get_split_conditions(self.trees)

        def iter_matches(
            counts: Mapping[int, np.ndarray],
        ) -> Iterator[tuple[int, np.ndarray]]:
            for condition in conditions:
                term_id, min_count = divmod(condition, COUNT_RANGE)
                if term_id in counts:
                    yield condition, np.flatnonzero(counts[term_id] >= min_count)

        return lambda counts, n: sum_tree_outputs(
            trees, intercept, dict(iter_matches(counts)), n
        )

    def contents(self) -> tuple[DataFrame, dict[str, Any]]:
        parameters = {
            "intercept": self.intercept,
            "trees": self.trees,
            "term_ids": self.term_ids,
        }
        return self.vocabulary, parameters
