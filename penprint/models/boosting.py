"""Gradient boosting with logistic loss on sparse word counts.

MLlib's trees densify every row to one bin per word, which does not scale to a text vocabulary. Here
each pass sums gradients over the non-zero entries only, and splits and leaf values follow Chen and
Guestrin (2016). Trees are grown sequentially. Split finding is exact: every observed count of every
word is a candidate threshold.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import broadcast

from penprint.models.features import WordFeatures
from penprint.models.gains import ROOT, Node, SplitRanking, SplitRules
from penprint.models.guesses import SplitPredictor
from penprint.models.histograms import IndexedRows
from penprint.models.passes import quantize
from penprint.models.subtrees import assign_nodes
from penprint.models.trees import COUNT_RANGE, BoostedTrees, Tree, get_split_conditions
from penprint.sources.workspace import cached

# Row margins are materialized after this many trees, capping the finished trees evaluated per pass.
TREES_PER_REFRESH = 17


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    A leaf's weight is the sum of its rows' hessians, p(1 - p), and must be at least
    `min_leaf_weight`. `seed` breaks ties between splits.

    In addition to a tree's confirmed nodes, each pass over the data speculatively evaluates up to
    `guessed_nodes` likely nodes, and grows small nodes to full depth. This saves passes without
    changing the trees. With 0, each level takes one pass.
    """

    n_trees: int = 50
    max_depth: int = 7
    learning_rate: float = 0.1
    seed: int = 1234
    l2_penalty: float = 1.0
    min_leaf_weight: float = 1.0
    guessed_nodes: int = 80

    def __post_init__(self) -> None:
        if self.n_trees < 1 or self.guessed_nodes < 0 or not 1 <= self.max_depth <= 15:
            raise ValueError(
                "need n_trees >= 1, guessed_nodes >= 0 and max_depth from 1 to 15"
            )

    @property
    def rules(self) -> SplitRules:
        """The settings used to evaluate a single split."""
        return SplitRules(self.l2_penalty, self.min_leaf_weight, self.seed)


def _assemble_tree(
    evaluated: Mapping[Node, SplitRanking], settings: BoostingSettings
) -> Tree:
    """Build a tree level by level from the best split of each evaluated node."""
    leaves = [(ROOT, *evaluated[ROOT][:2])]
    splits = []
    for depth in range(settings.max_depth):
        for leaf_index, (node, gradient, hessian) in enumerate(list(leaves)):
            if len(node) == depth and node in evaluated and evaluated[node].splits:
                _, condition, *yes_sums = evaluated[node].splits[0]
                splits.append((leaf_index, condition))
                leaves[leaf_index] = (
                    node | {-condition},
                    gradient - yes_sums[0],
                    hessian - yes_sums[1],
                )
                leaves.append((node | {condition}, *yes_sums))
    gradients, hessians = np.array([sums for _, *sums in leaves]).T
    leaf_values = -settings.learning_rate * gradients / (hessians + settings.l2_penalty)
    return Tree(splits, quantize(leaf_values).tolist())


def _grow_tree(
    rows: IndexedRows,
    recent_trees: Sequence[Tree],
    predictor: SplitPredictor,
    settings: BoostingSettings,
) -> Tree:
    evaluated = {}
    predictor.next_tree()
    while True:
        large_nodes, small_nodes, request = predictor.plan(recent_trees, evaluated)
        if not (large_nodes or small_nodes):
            return _assemble_tree(evaluated, settings)
        rankings = iter(rows.rank_splits(recent_trees, request, settings.rules))
        large_rankings = {node: next(rankings) for node in large_nodes}
        predictor.remember(large_rankings)
        evaluated |= large_rankings | dict(
            assign_nodes(small_nodes, rankings, settings.max_depth)
        )


def _grow_trees(features: WordFeatures, settings: BoostingSettings) -> Iterator[Tree]:
    rows = IndexedRows(features)
    n_remaining = settings.n_trees
    predictor = SplitPredictor(
        rows, settings.rules, settings.max_depth, settings.guessed_nodes
    )
    while n_remaining:
        recent_trees = []
        with cached(rows.blocks):
            while len(recent_trees) < min(n_remaining, TREES_PER_REFRESH):
                recent_trees.append(_grow_tree(rows, recent_trees, predictor, settings))
            if n_remaining := n_remaining - len(recent_trees):
                rows.advance(recent_trees)
        yield from recent_trees


def fit_boosted_trees(
    features: WordFeatures, settings: BoostingSettings = BoostingSettings()
) -> BoostedTrees:
    """Fit gradient-boosted trees on the training set of `features`."""
    trees = list(_grow_trees(features, settings))
    vocabulary = features.vocabulary
    split_term_ids = np.unique(
        np.array(get_split_conditions(trees), np.int64) // COUNT_RANGE
    )
    split_term_ids_df = vocabulary.sparkSession.createDataFrame(
        pa.table({"term_id": split_term_ids})
    )
    terms = vocabulary.join(broadcast(split_term_ids_df), "term_id").select(
        "term", "term_id"
    )
    intercept = features.prior_log_odds
    return BoostedTrees(
        features.preparation, vocabulary, intercept, trees, dict(terms.collect())
    )
