"""Reference implementations and comparison helpers shared by the operator tests."""

import os
import re
from collections import Counter
from collections.abc import Hashable, Iterable
from types import ModuleType

import duckdb
import pytest
from pyspark.sql import DataFrame

from penprint.llm.batches import GOLDEN_GAMMA
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import SCHEMAS


def find_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def count_hashed_ngrams(
    text: str | None, word_pattern: bytes, sizes: Iterable[int], bits: int
) -> Counter:
    """Count the byte n-grams of space-padded words per multiplicative hash bucket."""
    padded = [
        b" %s " % word
        for word in re.findall(word_pattern, (text or "").encode().lower())
    ]
    ngrams = (
        word[i : i + n]
        for word in padded
        for n in sizes
        for i in range(len(word) - n + 1)
    )
    return Counter(
        int.from_bytes(g, "little") * int(GOLDEN_GAMMA) % 2**64 >> 64 - bits
        for g in ngrams
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as a DuckDB query."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if os.path.exists(path := f"{data_dir}/{name}.parquet"):
                connection.read_parquet(path).create_view(name)
        result = connection.sql(query)
        types = [
            str(dtype).lower().replace("varchar", "string") for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types))
        assert_same_rows(collect_sorted_rows(df), result.fetchall())


def count_tile_rows(monkeypatch: pytest.MonkeyPatch, module: ModuleType) -> list[int]:
    """Spy on `module.map_tiles` and return a list that records each call's input row count."""
    map_tiles, counts = module.map_tiles, []

    def map_tiles_spy(df, *args):
        counts.append(df.count())
        return map_tiles(df, *args)

    monkeypatch.setattr(module, "map_tiles", map_tiles_spy)
    return counts
