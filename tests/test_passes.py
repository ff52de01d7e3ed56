"""Test repeated segment sums over the entries of a block."""

import numpy as np
import pytest

from penprint.models.passes import SegmentSummer


@pytest.mark.parametrize("sizes", [[1], [3, 0, 3, 1], [500, 40], range(60)], ids=str)
def test_short_and_long_segment_sums_match_bincount(sizes):
    rng = np.random.default_rng(0)
    segment_ids = rng.permutation(np.repeat(np.arange(len(sizes)), sizes))
    value_indices = rng.integers(50, size=len(segment_ids))
    sum_segments = SegmentSummer(segment_ids, value_indices)
    for values in rng.normal(size=(2, 50)):
        assert sum_segments(values) == pytest.approx(
            np.bincount(segment_ids, values[value_indices]), abs=1e-10
        )
