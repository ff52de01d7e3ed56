"""Speculative prediction of a tree's large nodes, so that one pass can verify all their levels.

Nodes with the same positive split conditions contain nearly the same rows, and gradients change
little between trees. Recent rankings therefore predict which few conditions are likely to be used
below a node, though not their order. A cheap pass aggregates rows by which of these candidates they
satisfy, and a draft tree is grown from the sums. Predictions only select the nodes to evaluate
against the full vocabulary: a misprediction costs extra passes but never changes a tree.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping, Sequence

import numpy as np

from penprint.models import subtrees
from penprint.models.gains import ROOT, Node, SplitRanking, SplitRules, children
from penprint.models.histograms import N_CANDIDATES, IndexedRows, HistogramRequest
from penprint.models.trees import Tree


class SplitPredictor:
    """Predicts splits from recent rankings, cached by each node's positive split conditions."""

    def __init__(
        self,
        rows: IndexedRows,
        rules: SplitRules,
        max_depth: int,
        max_speculative_nodes: int,
    ):
        self._rows = rows
        self._rules = rules
        self._max_depth = max_depth
        self._n_guesses = max_speculative_nodes
        self._tree = 0
        self._seen: dict[Node, list[tuple[int, SplitRanking]]] = defaultdict(list)

    def remember(self, rankings: Mapping[Node, SplitRanking]) -> None:
        """Cache node rankings, evicting earlier trees' entries for the same positive conditions."""
        for node, ranking in rankings.items():
            entries = self._seen[_positive_conditions(node)]
            entries[:] = [entry for entry in entries if entry[0] == self._tree] + [
                (self._tree, ranking)
            ]

    def next_tree(self) -> None:
        """Begin a new tree."""
        self._tree += 1

    def plan(
        self, recent_trees: Sequence[Tree], evaluated: Mapping[Node, SplitRanking]
    ) -> tuple[list[Node], list[Node], HistogramRequest]:
        """Return the large and small nodes to evaluate next, and their histogram request.

        Includes both confirmed and speculative nodes.
        """
        large_nodes, _, request = self._unknown(evaluated, {})
        drafts = (
            self._draft(recent_trees, large_nodes, request) if self._n_guesses else {}
        )
        return self._unknown(evaluated, drafts)

    def _is_small(self, node: Node) -> bool:
        return (
            self._n_guesses > 0
            and not _positive_conditions(node) <= self._rows.common_questions
        )

    def _unknown(
        self,
        evaluated: Mapping[Node, SplitRanking],
        drafts: Mapping[Node, SplitRanking],
    ) -> tuple[list[Node], list[Node], HistogramRequest]:
        branches, large_nodes, small_nodes = [], {}, {}
        queue = deque([(ROOT, 0)])
        speculation_budget = self._n_guesses
        while queue:
            node, node_id = queue.popleft()
            if node not in evaluated:
                (small_nodes if self._is_small(node) else large_nodes)[node] = node_id
            ranking = evaluated.get(node) or drafts.get(node)
            if not (ranking and ranking.splits and len(node) + 1 < self._max_depth):
                continue
            branches.append((node_id, ranking.splits[0].question))
            child_ids = 2 * len(branches) - 1, 2 * len(branches)
            weights = (
                ranking.splits[0].hessian,
                ranking.hessian - ranking.splits[0].hessian,
            )
            for child, node_id, weight in zip(
                children(node, ranking), child_ids, weights
            ):
                if weight >= 2 * self._rules.min_leaf_weight and (
                    node in evaluated or speculation_budget
                ):
                    queue.append((child, node_id))
                    speculation_budget -= node not in evaluated
        subtree_specs = [
            (node_id, self._max_depth - len(node))
            for node, node_id in small_nodes.items()
        ]
        return (
            list(large_nodes),
            list(small_nodes),
            HistogramRequest(branches, list(large_nodes.values()), subtree_specs),
        )

    def _draft(
        self,
        recent_trees: Sequence[Tree],
        nodes: Sequence[Node],
        request: HistogramRequest,
    ) -> dict[Node, SplitRanking]:
        """Estimate rankings for `nodes` and their large descendants using only candidate splits."""

        def is_expandable(node: Node) -> bool:
            return len(node) + 1 < self._max_depth and not self._is_small(node)

        candidates = [
            self._candidates(node) if is_expandable(node) else [] for node in nodes
        ]
        if not any(candidates):
            return {}
        drafts = {}
        aggregates = self._rows.sum_answers(recent_trees, request, candidates)
        for node, conditions, (bitmasks, sums) in zip(nodes, candidates, aggregates):
            matches = bitmasks >> np.arange(len(conditions))[:, None] & 1 > 0
            posting_lists = matches.sum(axis=1), matches.nonzero()[1]
            subset = subtrees.RowSubset(
                sums, np.array(conditions, np.int64), *posting_lists
            )
            drafts.update(
                subtrees.grow_subtree(subset, self._rules, node, is_expandable)
            )
        return drafts

    def _candidates(self, node: Node) -> list[int]:
        """Return the conditions with the highest relative gain in the most similar cached nodes.

        Uses nodes with the same positive conditions, falling back to the largest cached subset.
        """
        matching_keys = [key for key in self._seen if key <= node]
        relative_gains = Counter()
        for _, ranking in self._seen[max(matching_keys, key=len, default=ROOT)]:
            splits = [split for split in ranking.splits if -split.question not in node]
            relative_gains |= Counter(
                {split.question: split.gain / splits[0].gain for split in splits}
            )
        return [condition for condition, _ in relative_gains.most_common(N_CANDIDATES)]


def _positive_conditions(node: Node) -> Node:
    return frozenset(condition for condition in node if condition > 0)
