import random

import pytest
from pyspark.sql import functions as F

from revmart.operators.ranking import (
    get_first_n_rows,
    get_latest_per_key,
    get_top_n_per_group,
    with_max_before,
)
from tests.comparison import assert_rows


def test_latest_per_key_returns_full_row_and_treats_null_as_earliest(frame):
    df = frame(
        "key string, day int, id int, note string",
        [
            ("a", None, 9, "undated"),
            ("a", 1, 1, "loser"),
            ("a", 1, 2, None),
            (None, None, 3, "keyless"),
        ],
    )
    assert_rows(
        get_latest_per_key(df, ["key"], ["day", "id"]),
        [("a", 1, 2, None), (None, None, 3, "keyless")],
    )


def test_top_n_per_group_ranks_from_one(frame):
    df = frame("key string, score int", [("a", 1), ("a", 3), ("a", 2), ("b", 5)])
    assert_rows(
        get_top_n_per_group(df, ["key"], [F.desc("score")], 2),
        [("a", 3, 1), ("a", 2, 2), ("b", 5, 1)],
    )


def test_first_n_rows_sorts_strings_by_code_point(frame):
    df = frame("name string", [("😀",), ("～",), ("a",), ("B",), ("",)])
    assert_rows(get_first_n_rows(df, 4), [(1, ""), (2, "B"), (3, "a"), (4, "～")])


@pytest.mark.parametrize("max_window_rows", [1000, 50], ids=["one window", "split"])
def test_max_before_matches_reference_with_and_without_key_splitting(
    frame, max_window_rows
):
    rng = random.Random(3)
    data = [
        (
            key,
            rng.choice([None, 1, 2, 2, 2, 3]),
            row_id // 16,
            row_id,
            rng.choice([None, *range(row_id + 1)]),
        )
        for row_id, key in enumerate(["large"] * 150 + ["small", None] * 10)
    ]

    def sort_key(row):
        return (row[1] or 0, row[3])

    def get_preceding_max(row):
        preceding_values = (
            other[4]
            for other in data
            if other[0] == row[0] and sort_key(other) < sort_key(row)
        )
        return max(
            (value for value in preceding_values if value is not None), default=None
        )

    df = frame("key string, day int, block int, id int, value int", data)
    result_df = with_max_before(
        df, ["key"], ["day", "block", "id"], "value", "best", max_window_rows
    )
    assert_rows(result_df, [(*row, get_preceding_max(row)) for row in data])
