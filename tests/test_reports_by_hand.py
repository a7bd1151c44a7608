"""Additional report tests against hand-calculated results for the six-account dataset.

USD MRR is 212 in January and 196 in February. Usage revenue is 1.51 and services revenue is 1,800.
"""

from datetime import date
from decimal import Decimal

import pytest

from revmart.quality import assertions, listings
from revmart.reports import (
    accounts,
    additivity,
    exchange_rates,
    hierarchy,
    metrics,
    products,
    retention,
    revenue,
    usage,
)
from tests.comparison import assert_rows
from tests.data import small_company
from tests.data.files import make_records, write_tables

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
TOTAL_REVENUE = Decimal("2209.51")
UNRESTRICTED_ROLE = "GLOBAL_ROLE"


@pytest.fixture(scope="module")
def flawed_dir(tmp_path_factory):
    """Write the small company dataset with a few extra rows, most of them intentionally invalid."""
    extra_rows = {
        "raw_accounts": make_records(
            "account_key account_id segment contract_currency parent_account_id valid_from valid_to",
            ("8", "X", "SMB", "USD", "Q", "2024-01-10", "2024-01-12"),
            ("9", "X", "SMB", "USD", "Q", "2024-03-01", "2024-03-31"),
            ("10", "Z", None, "USD", None, "2024-02-30", None),
        ),
        "raw_account_products": make_records(
            "bridge_id account_id product_id start_date end_date",
            ("h2", "X", "core", "2024-01-01", "2024-01-18"),
            ("h3", "X", "core", "2024-01-18", "2024-01-19"),
            ("h4", "X", "extra", "2024-01-01", None),
        ),
    }
    tables = {
        name: rows + extra_rows.get(name, [])
        for name, rows in small_company.TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("flawed"), tables)


def test_quarterly_snapshot_reports_closing_and_peak_values(spark, small_dir):
    assert_rows(
        additivity.semi_additive_snapshot(spark, small_dir),
        [
            (JAN, "Enterprise", FEB, 1, 110, 1, 110),
            (JAN, "Mid-Market", FEB, 1, 52, 1, 52),
            (JAN, "SMB", FEB, 3, 34, 5, 112),
        ],
    )


def test_summing_distinct_account_counts_overstates_annual_count(spark, small_dir):
    assert_rows(
        additivity.naive_vs_correct(spark, small_dir),
        [
            (2024, "month", 2, 11, 6, 11 / 6),
            (2024, "product", 1, 6, 6, 1),
            (2024, "segment", 3, 7, 6, 7 / 6),
        ],
    )


def test_subtotals_sum_mrr_and_recompute_distinct_accounts(spark, small_dir):
    subtotals_df = additivity.mrr_subtotals(spark, small_dir)
    actual_df = subtotals_df.select(
        "segment", "total_mrr_usd", "subscription_count", "distinct_account_count"
    )
    per_segment = [
        ("Enterprise", 210, 2, 1),
        ("Mid-Market", 52, 1, 1),
        ("SMB", 146, 8, 5),
        (None, 408, 11, 6),
    ]
    assert_rows(actual_df, per_segment * 4)


def test_nrr_current_view_groups_closed_accounts_under_null_segment(spark, small_dir):
    assert_rows(
        retention.nrr_current_view(spark, small_dir, months=1),
        [
            (FEB, "Enterprise", 1, 100, 110, 1.1),
            (FEB, "Mid-Market", 1, 50, 52, 1.04),
            (FEB, "SMB", 3, 32, 34, 34 / 32),
            (FEB, None, 1, 30, 0, 0),
        ],
    )


def test_cohort_retention_starts_at_100_percent(spark, small_dir):
    assert_rows(
        retention.cohort_retention(spark, small_dir),
        [(JAN, 0, 6, 6, 212, 1, 1), (JAN, 1, 6, 5, 196, 5 / 6, 196 / 212)],
    )


def test_conformed_revenue_combines_all_lines_by_account_and_month(spark, small_dir):
    conformed_df = revenue.monthly_revenue_conformed(spark, small_dir)
    assert_rows(
        conformed_df.where("account_id = 'C'"),
        [
            ("C", JAN, 50, 0, 1300, 1350),
            ("C", FEB, 52, Decimal("1.3"), 0, Decimal("53.3")),
        ],
    )
    assert_rows(conformed_df.selectExpr("sum(total_usd)"), [(TOTAL_REVENUE,)])


def test_revenue_calendar_covers_all_dates_and_reconciles_to_total(spark, small_dir):
    calendar_df = revenue.daily_revenue_calendar(spark, small_dir)
    sunday = date(2023, 12, 31)
    date_attributes = (
        2023,
        4,
        "Q4",
        "2023-Q4",
        12,
        "Dec",
        "Dec",
        "2023-12",
        52,
        0,
        "Sun",
        31,
        True,
        False,
    )
    period_bounds = (date(2023, 12, 1), sunday, date(2023, 10, 1), date(2023, 1, 1))
    assert_rows(
        calendar_df.where(calendar_df.date_day == sunday),
        [(sunday, *date_attributes, *period_bounds, 0, 0, 500, 500)],
    )
    assert_rows(
        calendar_df.where("date_day = '2021-01-01'").select(
            "week_of_year", "total_usd"
        ),
        [(53, 0)],
    )
    assert_rows(
        calendar_df.selectExpr("count(*)", "sum(total_usd)"), [(1826, TOTAL_REVENUE)]
    )


def test_top_accounts_are_ranked_within_current_owner_region(spark, small_dir):
    emea_df = revenue.top_accounts_by_region(spark, small_dir).where("region = 'EMEA'")
    assert_rows(
        emea_df,
        [
            ("EMEA", 2024, 1, "C", Decimal("1403.3"), 1403.3 / 1445.3),
            ("EMEA", 2024, 2, "O", 42, 42 / 1445.3),
        ],
    )


def test_revenue_is_attributed_to_owner_as_of_billing_date(spark, small_dir):
    assert_rows(
        revenue.revenue_by_owner(spark, small_dir),
        [
            (2024, "North America", "Nia", 2, 0, 1, 210),
            (2024, "EMEA", "Emil", 4, 0, 3, 154),
            (2024, "APAC", "Asha", 3, 0, 2, 30),
            (2024, "LATAM", "Luz", 2, 0, 1, 14),
        ],
    )


def test_usage_is_attributed_once_per_product_active_on_usage_date(spark, flawed_dir):
    assert_rows(
        products.bridge_at_event_date(spark, flawed_dir),
        [
            ("core", "SMB", JAN, "Core", "CORE", 1, 1, Decimal("0.2")),
            ("extra", "SMB", JAN, None, None, 2, 1, Decimal("0.21")),
            (None, "Mid-Market", FEB, None, None, 1, 1, Decimal("1.3")),
        ],
    )


def test_fx_rate_coverage_groups_charges_by_rate_source(spark, small_dir):
    coverage_df = exchange_rates.fx_rate_coverage(spark, small_dir)
    assert_rows(
        coverage_df.where("revenue_line = 'subscription'").drop("revenue_line"),
        [
            ("USD", "usd", 7, 264, 264),
            ("GBP", "published", 1, 40, 50),
            ("GBP", "filled", 1, 40, 52),
            ("EUR", "missing", 1, 20, 20),
            ("EUR", "filled", 1, 20, 22),
        ],
    )
    assert_rows(coverage_df.selectExpr("sum(amount_usd)"), [(TOTAL_REVENUE,)])


def test_account_last_version_includes_closed_accounts(spark, small_dir):
    assert_rows(
        accounts.account_last_version(spark, small_dir).where(
            "account_id IN ('C', 'X')"
        ),
        [
            ("C", 3, "Mid-Market", FEB, None, "SMB", 2, 1),
            ("X", 6, "SMB", JAN, date(2024, 1, 15), "SMB", 1, 0),
        ],
    )


def test_detects_usage_after_account_end_date(spark, small_dir):
    result_df = usage.usage_outside_validity(spark, small_dir)
    assert_rows(
        result_df, [("X", "after_end", 2, 1, date(2024, 1, 18), date(2024, 1, 21), 110)]
    )


def test_hierarchy_chain_audit_reports_termination_reason(spark, small_dir):
    assert_rows(
        hierarchy.hierarchy_chain_audit(spark, small_dir),
        [
            ("R", "R", 0, "root"),
            ("C", "R", 1, "root"),
            ("O", "O", 0, "orphan"),
            ("P", "O", 1, "orphan"),
            ("Y", "Y", 0, "closed_parent"),
        ],
    )


def test_hierarchy_group_revenue_reconciles_to_total(spark, small_dir):
    assert_rows(
        hierarchy.hierarchy_group_revenue(spark, small_dir),
        [
            ("R", 2023, 0, 0, 500, 500, 1),
            ("R", 2024, 312, Decimal("1.3"), 1300, Decimal("1613.3"), 2),
            ("UNKNOWN", 2024, 96, Decimal("0.21"), 0, Decimal("96.21"), 4),
        ],
    )


def test_only_closed_account_lowers_active_mrr_ratio(spark, small_dir):
    ratios_df = metrics.active_mrr_ratio(spark, small_dir, UNRESTRICTED_ROLE)
    assert_rows(
        ratios_df.where("active_ratio != 1"),
        [(JAN, "SMB", 102, 72, 72 / 102, 82 / 112)],
    )


def test_rollup_metrics_sum_mrr_and_take_peak_subsidiary_count(spark, small_dir):
    rollup_df = metrics.rollup_metrics(spark, small_dir, UNRESTRICTED_ROLE)
    assert_rows(
        rollup_df.select(
            "ancestor_id", "total_mrr_usd_with_subs", "peak_subsidiary_count"
        ),
        [
            ("R", 312, 2),
            ("C", 102, 1),
            ("O", 52, 2),
            ("P", 10, 1),
            ("Y", 14, 1),
            ("UNKNOWN", 42, 1),
        ],
    )


def test_metrics_group_by_signing_and_billing_dates_independently(spark, tmp_path):
    charges = make_records(
        "subscription_id account_id mrr_amount created_at billing_month",
        ("a", "A", "1", "2023-12-31", "2024-01-01"),
        ("b", "A", "2", "2023-10-01", "2024-03-01"),
        ("c", "B", "4", "2019-01-01", "2024-04-01"),
    )
    result_df = metrics.metrics_by_date_role(
        spark, write_tables(tmp_path, {"raw_subscriptions": charges}), UNRESTRICTED_ROLE
    )
    assert_rows(
        result_df, [(2023, 4, 2024, 1, 3, 2, 1), (None, None, 2024, 2, 4, 1, 1)]
    )


def test_not_null_check_lists_missing_and_unparseable_raw_values(spark, flawed_dir):
    assert_rows(
        listings.check_not_null(spark, flawed_dir).where("column_name != 'owner_type'"),
        [
            ("raw_accounts", "segment", "10", None),
            ("raw_accounts", "valid_from", "10", "2024-02-30"),
        ],
    )


def test_relationship_check_lists_unmatched_foreign_keys(spark, flawed_dir):
    assert_rows(
        listings.check_relationships(spark, flawed_dir),
        [
            ("raw_accounts", "parent_account_id", "Q", 2),
            ("raw_account_products", "product_id", "extra", 1),
        ],
    )


def test_history_gap_is_measured_from_max_preceding_end_date(spark, flawed_dir):
    max_valid_to = date(2024, 1, 15)
    assert_rows(
        assertions.check_account_history(spark, flawed_dir),
        [
            (8, "X", date(2024, 1, 10), max_valid_to, "overlap"),
            (9, "X", date(2024, 3, 1), max_valid_to, "gap"),
        ],
    )
