"""Tests for connected components and tiled comparison within large candidate groups."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from penprint.llm import groups
from penprint.llm.components import connected_components
from penprint.sources.workspace import scratch_tables
from tests.compare import collect_sorted_rows
from tests.llm.compare import find_connected_components


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [*pairwise(range(70)), *((5_000, leaf) for leaf in range(1_000, 1_200))]
    edges += [(rng.randrange(-90, -1), rng.randrange(-90, -1)) for _ in range(70)]
    edges_df = spark.createDataFrame(
        [*edges, *edges, (77, 77), (78, None)], "a long, b long"
    )
    with scratch_tables(spark, "components") as store:
        actual = collect_sorted_rows(connected_components(edges_df, store))
    expected = find_connected_components(edges)
    assert [(node, expected[root]) for node, root in actual] == sorted(expected.items())
    assert len({root for _, root in actual}) == len(set(expected.values()))


@pytest.fixture
def link_numbers(spark, monkeypatch, configure):
    """Return a function that links values at most 2 apart within each group, using small tiles."""
    monkeypatch.setattr(groups, "BLOCK_ROWS", 25)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    n_comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(batch):
        values = batch["value"].to_numpy()
        assert np.unique(batch["tile"], return_counts=True)[1].max() <= 100

        def match(left, right):
            n_comparisons.add(len(left))
            return np.abs(values[left] - values[right]) <= 2

        return match

    def link(members):
        rows = [(node, key, value, 8) for node, (key, value) in enumerate(members)]
        nodes_df = spark.createDataFrame(
            rows, "node long, key long, value long, n_bytes int"
        )
        with scratch_tables(spark, "groups") as store:
            groups_df = store(groups.build_candidate_groups(nodes_df))
            return (
                collect_sorted_rows(
                    groups.link_groups(groups_df, nodes_df, make_matcher, store)
                ),
                n_comparisons.value,
            )

    return link


def test_splitting_groups_preserves_connectivity(link_numbers):
    rng = random.Random(2)
    members = [(1, rng.randrange(900)) for _ in range(200)]
    members += [(2, rng.choice([0, 0, 0, 500, rng.randrange(90)])) for _ in range(300)]
    members += [(rng.randrange(3, 40), rng.randrange(12)) for _ in range(100)]
    expected = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(members), 2)
        if left[0] == right[0] and abs(left[1] - right[1]) <= 2
    ]
    assert find_connected_components(
        link_numbers(members)[0]
    ) == find_connected_components(expected)


def test_large_near_duplicate_group_scales_linearly(link_numbers):
    edges, n_comparisons = link_numbers([(1, i % 3) for i in range(3_000)])
    assert find_connected_components(edges) == dict.fromkeys(range(3_000), 0)
    assert max(len(edges), n_comparisons) < 2 * 3_000
