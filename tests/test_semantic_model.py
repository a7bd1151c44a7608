from collections import Counter
from datetime import date

import pytest

from revmart.marts.star import StarSchema
from revmart.reports.metrics import metric_query
from revmart.semantic.model import (
    DIMENSIONS,
    METRICS,
    RELATIONSHIPS,
    get_metric_names,
    supports_dimension,
)
from revmart.semantic.query import InvalidRequest, browse, query_metrics
from tests.comparison import assert_rows
from tests.data import small_company
from tests.data.files import write_tables

UNRESTRICTED_ROLE = "GLOBAL_ROLE"


def test_model_defines_all_metrics_dimensions_and_relationships():
    additivity_counts = Counter(metric.additivity for metric in METRICS.values())
    assert additivity_counts == {"additive": 13, "semi-additive": 2, "non-additive": 4}
    assert len(set(DIMENSIONS)) == 55
    assert sum(map(len, RELATIONSHIPS.values())) == 10


@pytest.mark.parametrize("fact", RELATIONSHIPS)
def test_metrics_can_be_grouped_by_all_supported_dimensions(small, fact):
    dimensions = [
        str(dimension)
        for dimension in DIMENSIONS
        if supports_dimension(fact, dimension)
    ]
    result_df = query_metrics(
        small, get_metric_names(fact), dimensions, role="EMEA_ROLE"
    )
    assert len(result_df.first()) == len(dimensions) + len(get_metric_names(fact))
    for name in get_metric_names(fact):
        assert result_df.schema[name].metadata == {
            "additivity": METRICS[name].additivity
        }


def test_multi_fact_query_does_not_fan_out(small):
    metrics = [
        "total_mrr",
        "total_mrr_usd",
        "active_mrr",
        "total_units_consumed",
        "milestone_count",
    ]
    assert_rows(
        query_metrics(small, metrics, role=UNRESTRICTED_ROLE), [(384, 408, 354, 310, 2)]
    )


def test_metrics_are_null_for_groups_without_fact_rows(small):
    assert_rows(
        query_metrics(
            small,
            ["total_mrr_usd", "milestone_count"],
            ["segment"],
            role=UNRESTRICTED_ROLE,
        ),
        [
            ("Enterprise", 210, None),
            ("Mid-Market", 52, None),
            ("SMB", 146, 1),
            (None, None, 1),
        ],
    )


def test_current_view_restates_history(small):
    assert_rows(
        query_metrics(
            small, ["total_mrr_usd"], ["segment_current"], role=UNRESTRICTED_ROLE
        ),
        [("Enterprise", 210), ("Mid-Market", 102), ("SMB", 66), (None, 30)],
    )


@pytest.mark.parametrize(
    ("where", "accounts"),
    [
        ({}, 6),
        ({"dim_date_billing.month": 2}, 5),
        (
            {
                "segment": ["SMB", "Mid-Market"],
                "billing_month": lambda month: month > date(2024, 1, 1),
            },
            4,
        ),
        ({"segment_current": [None, "Enterprise"]}, 2),
        ({"segment": []}, 0),
    ],
)
def test_distinct_account_count_is_recomputed_per_filter(small, where, accounts):
    assert_rows(
        query_metrics(
            small, ["distinct_account_count"], where=where, role=UNRESTRICTED_ROLE
        ),
        [(accounts,)],
    )


@pytest.mark.parametrize("role", ["NOROLE", "global_role", "x' OR role_name != '"])
def test_unmapped_role_sees_no_fact_rows(small, role):
    assert_rows(
        query_metrics(small, ["subscription_count", "total_mrr"], role=role),
        [(0, None)],
    )


def test_facts_cannot_be_read_without_a_role(small):
    with pytest.raises(ValueError, match="role is required"):
        query_metrics(small, ["total_mrr"], role="")
    with pytest.raises(ValueError, match="role is required"):
        browse(small, ["project_name"])


def test_metric_query_has_no_default_role_or_filter(spark, small_dir):
    assert_rows(
        metric_query(spark, small_dir, ["subscription_count"], role=UNRESTRICTED_ROLE),
        [(11,)],
    )
    with pytest.raises(TypeError, match="role"):
        metric_query(spark, small_dir, ["subscription_count"])


@pytest.mark.parametrize(
    ("metrics", "by", "where", "complaint"),
    [
        ([], [], {}, "at least one"),
        (["profit"], [], {}, "Unknown metrics"),
        (["total_mrr"], ["colour"], {}, "Unknown dimension"),
        (["total_mrr"], ["year"], {}, "ambiguous"),
        (
            ["total_mrr", "milestone_count"],
            ["segment_current"],
            {},
            "cannot be reached",
        ),
        (["total_mrr"], [], {"usage_date": None}, "cannot be reached"),
        (["total_mrr"], {"total_mrr": "segment"}, {}, "repeat"),
        (["total_mrr"], {"a, b": "segment"}, {}, "plain names"),
        (["total_mrr_with_subs"], ["billing_month"], {}, "once per ancestor"),
        (["total_mrr_with_subs"], [], {"ancestor_id": ["R", "C"]}, "once per ancestor"),
    ],
)
def test_invalid_requests_are_rejected(small, metrics, by, where, complaint):
    with pytest.raises(InvalidRequest, match=complaint):
        query_metrics(small, metrics, by, where, role=UNRESTRICTED_ROLE)


@pytest.mark.parametrize(
    ("where", "total"), [({"ancestor_id": "R"}, 312), ({"is_root_ancestor": True}, 354)]
)
def test_subtree_metrics_are_additive_across_disjoint_subtrees(small, where, total):
    assert_rows(
        query_metrics(
            small, ["total_mrr_usd_with_subs"], where=where, role=UNRESTRICTED_ROLE
        ),
        [(total,)],
    )


def test_summing_overlapping_roots_requires_allow_double_counting(spark, tmp_path):
    # C has an active parent, R, but is also incorrectly listed as an orphan.
    tables = small_company.TABLES | {
        "orphan_accounts": [{"account_id": "O"}, {"account_id": "C"}]
    }
    star = StarSchema(spark, write_tables(tmp_path, tables))
    metrics = ["total_mrr_usd_with_subs"]
    query_kwargs = {"where": {"is_root_ancestor": True}, "role": UNRESTRICTED_ROLE}
    with pytest.raises(InvalidRequest, match="under two roots"):
        query_metrics(star, metrics, **query_kwargs)
    assert_rows(
        query_metrics(star, metrics, **query_kwargs, allow_double_counting=True),
        [(354 + 102,)],
    )


def test_browse_applies_row_level_security_to_facts_only(small):
    assert_rows(browse(small, ["project_name"], role="EMEA_ROLE"), [("Launch",)])
    assert_rows(
        browse(small, ["account_name"], role="NOROLE", limit=2),
        [(1, "Child"), (2, "Ex")],
    )
    with pytest.raises(InvalidRequest, match="exactly one table"):
        browse(small, ["segment", "segment_current"])
