import json

from revmart.quality import assertions
from revmart.quality.checks import build_checks, find_violations
from tests.comparison import assert_rows


def test_null_handling_per_check_type(frame):
    df = frame(
        "id int, day int, code string",
        [(1, 1, "a"), (1, 2, "A"), (None, None, "A"), (None, None, None), (2, 3, "")],
    )
    violations_df = find_violations(
        "things", df, build_checks(row_id="id", grain=["day"], code=["a"])
    )
    assert_rows(
        violations_df.selectExpr(
            "check_name", "column_names", "offender[0]", "row_count", "failures"
        ),
        [
            ("not_null", "id", None, 2, 2),
            ("not_null", "day", None, 2, 2),
            ("unique", "id", "1", 2, 1),
            ("accepted_values", "code", "A", 2, 1),
            ("accepted_values", "code", "", 1, 1),
            ("unique_combination", "day", None, 2, 1),
        ],
    )


def test_keep_rows_includes_full_failing_row(frame):
    df = frame("id int, name string", [(1, None), (2, "fine")])
    (violation,) = find_violations(
        "things", df, build_checks(required=["name"]), keep_rows=True
    ).collect()
    assert json.loads(violation.offender[0]) == {"id": 1, "name": None}


def test_orphan_check_fails_on_missing_or_duplicate_unknown_ancestor(frame):
    hierarchy_df = frame(
        "account_id string, ancestor_id string",
        [("fine", "UNKNOWN"), *[("twice", "UNKNOWN")] * 2],
    )
    orphans_df = frame(
        "account_id string", [("fine",), ("fine",), ("twice",), ("lost",)]
    )
    assert_rows(
        assertions.count_unknown_ancestors(hierarchy_df, orphans_df),
        [("fine", 1, True), ("twice", 2, False), ("lost", 0, False)],
    )


def test_gap_count_check_passes_only_at_expected_count(frame):
    rates_df = frame("is_gap_filled boolean", [(True,), (False,)])
    assert_rows(assertions.find_gap_count_mismatch(rates_df, 1), [])
    assert_rows(assertions.find_gap_count_mismatch(rates_df.limit(0), 1), [(0, 1)])
