"""Tests for the published semantic model, which lets SQL clients reproduce the library's results."""

from decimal import Decimal, localcontext

import pytest

from revmart.functions.money import multiply_exact
from revmart.marts.star import StarSchema
from revmart.quality.relationships import audit_relationships
from revmart.semantic.model import get_relationships
from tests.comparison import assert_rows, collect_rows
from tests.data import small_company
from tests.data.files import make_records, write_tables

EMEA, NORTH = "EMEA_ROLE", "NA_ROLE"
AUDIT_COLUMNS = (
    "fact_rows",
    "unmatched_rows",
    "ambiguous_rows",
    "unmatched_usd",
    "overcount_usd",
    "key_is_unique",
)


def test_audit_reports_unmatched_closed_account_and_fan_out_from_open_versions(
    spark, tmp_path
):
    extra_versions = make_records(
        "account_key account_id valid_from",
        ("8", "C", "2024-06-01"),
        ("9", "C", "2024-07-01"),
    )
    tables = small_company.TABLES | {
        "raw_accounts": small_company.TABLES["raw_accounts"] + extra_versions
    }
    audit_df = audit_relationships(
        StarSchema(spark, write_tables(tmp_path, tables)), get_relationships()
    )
    assert collect_rows(
        audit_df.where("fact_name = 'fact_subscriptions'"),
        "fact_column",
        *AUDIT_COLUMNS,
    ).keys() == {
        ("account_id", 11, 1, 2, 30, 2 * (50 + 52), False),
        *(
            (column, 11, 0, 0, 0, 0, True)
            for column in ("account_key", "billing_month", "created_date")
        ),
    }


def test_audit_returns_one_row_per_relationship_for_empty_warehouse(spark, tmp_path):
    audit_df = audit_relationships(
        StarSchema(spark, write_tables(tmp_path, {})), get_relationships()
    )
    assert_rows(audit_df.select(*AUDIT_COLUMNS), [(0, 0, 0, 0, 0, True)] * 10)


def test_multiply_exact_preserves_decimal_precision(frame):
    cases = [
        (Decimal("-1234567890123.123456789012345"), 1_000_000_007),
        (Decimal("1e-15"), 3),
        (Decimal(5), 0),
    ]
    result_df = frame("usd decimal(38, 15), n long", cases).selectExpr(
        multiply_exact("usd", "n", 15)
    )
    with localcontext(prec=60):
        assert_rows(result_df, [(usd * n,) for usd, n in cases])
