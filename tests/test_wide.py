"""Tests that wide tables match their long-format input."""

import pytest

from penprint.operators import wide
from tests.compare import collect_sorted_rows

LABELS = [
    "",
    " ",
    "EN",
    "en",
    "en_2",
    'a"b',
    "a,b",
    "a.b",
    "`",
    "row_num",
    "null",
    "1",
    "～",
    "🙂",
]
SCHEMA = "who string, `what.for` string, n long"


@pytest.mark.parametrize("page_width", [500, 7, 5])
def test_round_trip_preserves_labels_and_counts(
    spark, tmp_path, monkeypatch, page_width
):
    monkeypatch.setattr(wide, "COLUMNS_PER_PAGE", page_width)
    counts = {(LABELS[i % 5], label): i + 1 for i, label in enumerate(LABELS)}
    long_rows = [(*pair, n) for pair, n in counts.items()] * 2 + [
        ("lone", None, 9),
        (None, "none", 9),
    ]
    wide.write_wide(
        spark.createDataFrame(long_rows, SCHEMA), str(tmp_path), "who", "what.for"
    )
    pages = wide.read_wide(spark, str(tmp_path))

    row_names = sorted([*LABELS[:5], "lone"])
    column_labels = sorted([*LABELS, "none"])
    assert [
        label for page_df in pages for label in wide.get_column_labels(page_df)
    ] == column_labels
    assert len(pages) == -(-len(column_labels) // page_width)
    for page_df in pages:
        assert collect_sorted_rows(page_df) == [
            (
                row_num,
                row_name,
                *(
                    2 * counts.get((row_name, label), 0)
                    for label in wide.get_column_labels(page_df)
                ),
            )
            for row_num, row_name in enumerate(row_names, start=1)
        ]
    _, row_name, header, line = collect_sorted_rows(wide.to_csv_lines(spark, pages))[0]
    assert header.startswith('""," ","1","EN","`","a""b","a,b",')
    assert line == ",".join(
        str(2 * counts.get((row_name, label), 0)) for label in column_labels
    )


def test_write_wide_applies_custom_order_and_overwrites_all_pages(spark, tmp_path):
    long_df = spark.createDataFrame([("b", "y", 1), ("a", "x", 2)], SCHEMA)
    sort_options = {"row_order": "n", "column_order": "n"}
    (page_df,) = wide.write_wide(
        long_df, str(tmp_path), "who", "what.for", **sort_options
    )
    assert page_df.columns == ["row_num", "row_name", "y", "x"]
    assert collect_sorted_rows(page_df) == [(1, "b", 1, 0), (2, "a", 0, 2)]
    assert wide.write_wide(long_df.limit(0), str(tmp_path), "who", "what.for") == []
