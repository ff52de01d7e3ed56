"""Split gain computation and ranking, based on a node's gradient and hessian sums."""

from typing import NamedTuple

import numpy as np

# The split conditions on the path to a node: positive for a yes branch, negative for a no branch.
Node = frozenset[int]
ROOT: Node = frozenset()

_MIN_GAIN = 1e-6
# Avoids division by zero when one side of a split is empty.
_MIN_PENALTY = 1e-30


class Split(NamedTuple):
    """A split condition (`question`), its gain, and its yes branch's gradient and hessian sums."""

    gain: float
    question: int
    gradient: float
    hessian: float


class SplitRanking(NamedTuple):
    """A node's gradient and hessian sums, and its top valid splits by descending gain."""

    gradient: float
    hessian: float
    splits: list[Split]


class SplitRules(NamedTuple):
    """Regularization and constraints for evaluating splits. `seed` breaks ties."""

    l2_penalty: float
    min_leaf_weight: float
    seed: int

    def lots(self, conditions: np.ndarray) -> np.ndarray:
        """Return a seeded tie-break key per condition. For equal gains, lower keys rank first."""
        return conditions * (np.random.default_rng(self.seed).integers(1 << 62) | 1)

    def rank(
        self, node_sum: complex, conditions: np.ndarray, split_sums: np.ndarray, n: int
    ) -> SplitRanking:
        """Return a node's `n` best splits, given its total and each condition's yes-branch sum.

        Each sum is a complex number: the gradient is the real part, the hessian the imaginary part.
        """

        def structure_score(sums: np.ndarray) -> np.ndarray:
            return (
                sums.real * sums.real / (sums.imag + max(self.l2_penalty, _MIN_PENALTY))
            )

        eligible = np.flatnonzero(split_sums.imag >= self.min_leaf_weight)
        no_sums = node_sum - (yes_sums := split_sums.take(eligible))
        gains = (
            structure_score(yes_sums)
            + structure_score(no_sums)
            - structure_score(node_sum)
        ) * (no_sums.imag >= self.min_leaf_weight)
        top_indices = np.flatnonzero(gains > _MIN_GAIN)
        if len(top_indices) > n:
            top_indices = np.flatnonzero(gains >= np.partition(gains, -n)[-n])
        top_conditions = conditions[eligible[top_indices]]
        order = np.lexsort((self.lots(top_conditions), -gains[top_indices]))[:n]
        columns = (
            gains[top_indices],
            top_conditions,
            yes_sums[top_indices].real,
            yes_sums[top_indices].imag,
        )
        splits = map(Split, *(column[order].tolist() for column in columns))
        return SplitRanking(float(node_sum.real), float(node_sum.imag), list(splits))


def children(node: Node, ranking: SplitRanking) -> list[Node]:
    """Return the yes and no children of a node's best split, or an empty list if it has none."""
    return [
        node | {sign * split.question}
        for split in ranking.splits[:1]
        for sign in (1, -1)
    ]
