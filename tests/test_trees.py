import random
from datetime import date, timedelta

from revmart.operators.history import History
from revmart.operators.trees import (
    CYCLE,
    LOST,
    TOP,
    resolve_ancestors,
    resolve_ancestor_history,
)
from tests.comparison import assert_rows


def walk_to_root(parents: dict, node: str) -> tuple[str, str]:
    path = [node]
    while (parent := parents[path[-1]]) in parents and parent not in path:
        path.append(parent)
    return "/".join(path), TOP if parent is None else CYCLE if parent in path else LOST


def test_resolve_ancestors_matches_iterative_traversal(frame):
    rng = random.Random(11)
    nodes = [f"n{i}" for i in range(150)]
    parents = {node: rng.choice([*nodes, *[None, "missing"] * 5]) for node in nodes}
    parents |= {f"chain{i}": f"chain{i + 1}" for i in range(300)} | {"chain300": None}
    parents |= {f"loop{i}": f"loop{(i + 1) % 37}" for i in range(37)}
    parents |= {"self": "self", "below_self": "self", "below_loop": "loop5"}

    ancestors_df = resolve_ancestors(
        frame("id string, parent string", list(parents.items())), "id", "parent"
    )

    expected = [(node, *walk_to_root(parents, node)) for node in parents]
    assert_rows(
        ancestors_df.selectExpr("id", "array_join(path, '/')", "ending"), expected
    )
    assert_rows(
        ancestors_df.where(f"ending = '{LOST}'").select("next_node").distinct(),
        [("missing",)],
    )


def test_resolve_ancestors_returns_no_rows_for_empty_input(frame):
    assert resolve_ancestors(
        frame("id string, parent string", []), "id", "parent"
    ).isEmpty()


def test_ancestor_history_returns_point_in_time_paths(frame):
    def jan(day):
        return date(2024, 1, day)

    versions_df = frame(
        "version int, id string, parent string, first date, last date",
        [
            (1, "leaf", "middle", jan(2), None),
            (2, "middle", "old", jan(3), jan(8)),
            (3, "middle", "new", jan(5), jan(6)),
            (4, "old", None, jan(1), None),
            (5, "new", "leaf", jan(6), None),
        ],
    )
    ancestor_history = resolve_ancestor_history(
        History.of(versions_df, ["id"], "first", "last"), "parent", "version"
    )
    days_df = frame("id string, day date", [("leaf", jan(day)) for day in range(1, 10)])
    paths_df = ancestor_history.attach(
        days_df, "day", "array_join(path, '/') AS path"
    ).orderBy("day")
    assert [row.path for row in paths_df.collect()] == [
        None,
        "leaf",
        "leaf/middle/old",
        "leaf/middle/old",
        "leaf/middle",
        "leaf/middle/new",
        "leaf/middle/old",
        "leaf/middle/old",
        "leaf",
    ]


def test_ancestor_history_matches_traversal_when_parents_change_daily(frame):
    rng = random.Random(12)
    nodes = [f"n{i}" for i in range(6)]
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(150)]
    trees = {
        day: {
            node: rng.choice([*nodes, None, "missing"]) for node in rng.sample(nodes, 5)
        }
        for day in days
    }
    rows = [
        (1, node, parent, day)
        for day, parents in trees.items()
        for node, parent in parents.items()
    ]
    versions_df = frame("version int, id string, parent string, day date", rows)

    ancestor_history = resolve_ancestor_history(
        History.of(versions_df, ["id"], "day", "day"), "parent", "version"
    )

    paths_df = ancestor_history.attach(
        versions_df.select("id", "day"), "day", "array_join(path, '/') AS path"
    )
    assert_rows(
        paths_df,
        [(node, day, walk_to_root(trees[day], node)[0]) for _, node, _, day in rows],
    )
