"""Tests for the compute and memory cost of scoring texts with decision trees."""

import tracemalloc

import numpy as np

from penprint.models import trees
from penprint.models.trees import COUNT_RANGE, Tree

TREE = Tree([(0, 1), (1, 2), (0, 3), (2, 4)], [0.5, 1.0, 2.0, 3.0, 4.0])


class AnswersSpy(dict):
    """Maps split conditions to matching rows and records which entries are accessed."""

    def __init__(self, rows):
        super().__init__(
            {
                condition: np.array(row_indices)
                for condition, row_indices in rows.items()
            }
        )
        self.read = set()

    def get(self, condition):
        self.read |= {condition} & self.keys()
        return super().get(condition)


def test_skips_splits_below_absent_term():
    rows_by_condition = AnswersSpy({2: [0, 1], 3: [1], 4: [0]})
    assert TREE.outputs(rows_by_condition, 3).tolist() == [0.5, 3.0, 0.5]
    assert rows_by_condition.read == {3}
    assert TREE.outputs(AnswersSpy({2: [0], 4: [0]}), 2).tolist() == [0.5, 0.5]
    rows_by_condition = AnswersSpy({1: [0, 1, 2], 2: [0, 1, 3], 4: [0]})
    assert TREE.outputs(rows_by_condition, 4).tolist() == [4.0, 2.0, 1.0, 0.5]


def test_cells_unused_by_any_split_are_not_sorted():
    n_cells = 500_000
    row_indices = np.arange(n_cells)
    term_ids = np.arange(n_cells) % 1_000
    counts = np.arange(n_cells) % 3
    conditions = [7 * COUNT_RANGE + 1, 7 * COUNT_RANGE + 2, 2_000 * COUNT_RANGE + 1]
    tracemalloc.start()
    try:
        rows_by_condition = trees._evaluate_conditions(
            conditions, row_indices, term_ids, counts
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    for condition in conditions:
        term_id, min_count = divmod(condition, COUNT_RANGE)
        assert (
            sorted(rows_by_condition[condition])
            == row_indices[(term_ids == term_id) & (counts >= min_count)].tolist()
        )
    assert peak_bytes < row_indices.nbytes + term_ids.nbytes + counts.nbytes
