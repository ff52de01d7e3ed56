"""Tests that optimized variant sampling and text rendering match the reference results."""

import numpy as np
import pytest

from penprint.explain import sampling
from penprint.explain.sampling import Sampling, Variants


@pytest.mark.parametrize("n_features", [1, 18, 300])
def test_masks_match_unbatched_permutation(n_features):
    rng = np.random.default_rng([1234, 7])
    n_active_features = rng.integers(1, n_features, 5_000, endpoint=True)
    n_active_features[0] = n_features
    expected = rng.permuted(np.arange(n_features) < n_active_features[:, None], axis=1)
    assert np.array_equal(Sampling().masks(7, n_features), expected)


@pytest.mark.parametrize("n_shares", [1, 3])
def test_short_segments_are_rendered_without_arrays(monkeypatch, n_shares):
    segments = [["né", ",", "b", "-", "né", " "], ["!"]]
    case = {"case_id": 1, "features": ["né", "b"], "stretches": segments}
    variants = Variants(case, Sampling())
    monkeypatch.delattr(sampling, "spell")
    batches = [
        batch
        for shard in range(n_shares)
        for batch in variants.fragments(shard, n_shares)
    ]
    assert sorted(row for batch in batches for row in zip(*batch.values())) == [
        (0, 0, " , -  "),
        (0, 1, "né, -né "),
        (0, 2, " ,b-  "),
        (0, 3, "né,b-né "),
        (1, 0, "!"),
    ]
