"""Data quality checks that span rows or tables. Each returns its violations, so an empty result is a pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.functions.dates import BEFORE_MIN_DATE, month_number
from revmart.functions.literals import date_literal
from revmart.marts.dimensions import with_max_over_earlier_versions
from revmart.marts.hierarchy import UNKNOWN, get_listed_orphans
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate, materialize, union_all
from revmart.operators.history import History
from revmart.operators.skew import MAX_BROADCAST_HASHES, skew_join

# Products of this type are billed by usage, so no subscription charge is expected for them.
USAGE_BILLED_TYPE = "MARKETPLACE"

_MONTHS_PER_MASK = 60


def check_ownership_overlaps(
    spark: SparkSession, data_dir: str, inclusive: bool = False
) -> DataFrame:
    """Find accounts assigned to two owners at once, which breaks row-level security and per-owner reports."""
    return find_ownership_overlaps(
        StarSchema(spark, data_dir)["dim_account_ownership"], inclusive
    )


def find_ownership_overlaps(ownership: DataFrame, inclusive: bool = False) -> DataFrame:
    """Return each pair of overlapping ownership rows per account. A shared boundary day counts if ``inclusive``."""
    history = History.of(ownership, ["account_id"], "valid_from", "valid_to")
    return history.overlaps("ownership_id", inclusive).selectExpr(
        "account_id",
        "a.ownership_id AS ownership_a",
        "b.ownership_id AS ownership_b",
        "a.range_start AS a_valid_from",
        "a.range_end AS a_valid_to",
        "b.range_start AS b_valid_from",
        "b.range_end AS b_valid_to",
    )


def check_usage_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usage whose API key was unassigned or assigned to a different account on the usage date."""
    star = StarSchema(spark, data_dir)
    return find_misattributed_usage(star["stg_usage_daily"], star.key_history)


def find_misattributed_usage(usage: DataFrame, assignments: History) -> DataFrame:
    """Return one row per usage record and conflicting key assignment. ``key_account_id`` is null if unassigned."""
    usage_records = usage.selectExpr(
        "usage_id", "api_key_id", "usage_date", "account_id AS usage_account_id"
    )
    joined = assignments.attach(
        _filter_misattribution_candidates(usage_records, assignments),
        "usage_date",
        "account_id AS key_account_id",
    )
    return joined.where("key_account_id IS NULL OR key_account_id != usage_account_id")


def check_unknown_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed orphan account and whether it rolls up to ``UNKNOWN`` exactly once.

    ``list_status`` validates the orphan list itself: ``not_current``, ``has_parent`` or ``ok``.
    """
    star = StarSchema(spark, data_dir)
    statuses = star.current_accounts("parent_account_id").selectExpr(
        "account_id", "IF(parent_account_id IS NULL, 'ok', 'has_parent') AS list_status"
    )
    counts = count_unknown_ancestors(
        star["dim_account_hierarchy"], star["orphan_accounts"]
    )
    return counts.join(statuses, "account_id", "left").fillna(
        {"list_status": "not_current"}
    )


def count_unknown_ancestors(hierarchy: DataFrame, orphans: DataFrame) -> DataFrame:
    """Count each listed orphan's ``UNKNOWN`` ancestors in ``hierarchy``. ``passed`` is true for exactly one."""
    unknown_counts = aggregate(
        hierarchy.where(f"ancestor_id = '{UNKNOWN}'"), ["account_id"], found="count(*)"
    )
    return (
        get_listed_orphans(orphans)
        .join(unknown_counts, "account_id", "left")
        .selectExpr(
            "account_id",
            "coalesce(found, 0) AS unknown_row_count",
            "found <=> 1 AS passed",
        )
    )


def check_fx_gap_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a violation if the number of forward-filled exchange rates differs from the expected count."""
    star = StarSchema(spark, data_dir)
    return find_gap_count_mismatch(
        star["dim_fx_rates_filled"], star.settings.expected_filled_rates
    )


def find_gap_count_mismatch(filled_rates: DataFrame, expected: int) -> DataFrame:
    """Return one row with the actual and ``expected`` counts of gap-filled days if they differ."""
    counts = filled_rates.selectExpr(
        "count_if(is_gap_filled) AS gap_filled_count",
        f"bigint({expected}) AS expected_count",
    )
    return counts.where("gap_filled_count != expected_count")


def check_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account versions that overlap earlier ones or follow a gap, causing duplicated or unmatched facts.

    ``covered_to`` is the last day covered by any earlier version of the account.
    """
    accounts = StarSchema(spark, data_dir)["dim_accounts"]
    versions = accounts.where("account_id IS NOT NULL AND valid_from IS NOT NULL")
    return (
        with_max_over_earlier_versions(versions, "valid_to_effective", "covered_to")
        .where("datediff(valid_from, covered_to) != 1")
        .selectExpr(
            "account_key",
            "account_id",
            "valid_from",
            "covered_to",
            "IF(valid_from <= covered_to, 'overlap', 'gap') AS issue",
        )
    )


def check_billing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which an account's product was active but not billed, or billed but not active.

    A month of the business period is due if the product is active on its first day. Months are encoded as bitmasks,
    so about one row per account and product is shuffled, and only mismatches are exploded back into months.
    """
    star = StarSchema(spark, data_dir)
    masks = union_all(
        [_expected_billing_months(star), _billed_months(star["stg_subscriptions"])]
    )
    combined_masks = aggregate(
        masks.where("account_id IS NOT NULL AND product_id IS NOT NULL"),
        ["account_id", "product_id", "mask_no"],
        due="coalesce(bit_or(due), 0)",
        billed="coalesce(bit_or(billed), 0)",
    )
    months_since_year_one = f"int(mask_no * {_MONTHS_PER_MASK} + bit) - 13"
    return (
        combined_masks.where("due != billed")
        .selectExpr("*", f"explode(sequence(0, {_MONTHS_PER_MASK - 1})) AS bit")
        .where("bit_get(due ^ billed, bit) = 1")
        .selectExpr(
            "account_id",
            "product_id",
            f"add_months(DATE'0001-01-01', {months_since_year_one}) AS month",
            "IF(bit_get(due, bit) = 1, 'unbilled', 'not_due') AS issue",
        )
    )


def _billed_months(subscriptions: DataFrame) -> DataFrame:
    with_month_number = subscriptions.selectExpr(
        "*", f"{month_number('billing_month')} AS month_no"
    )
    return with_month_number.where("month_no IS NOT NULL").selectExpr(
        "account_id",
        "product_id",
        f"month_no div {_MONTHS_PER_MASK} AS mask_no",
        f"shiftleft(1L, month_no % {_MONTHS_PER_MASK}) AS billed",
    )


def _expected_billing_months(star: StarSchema) -> DataFrame:
    usage_billed = star["dim_products"].where(f"product_type = '{USAGE_BILLED_TYPE}'")
    first_day = (
        f"greatest(effective_from, {date_literal(star.settings.business_start)})"
    )
    last_day = (
        f"least(effective_to_effective, {date_literal(star.settings.business_end)})"
    )
    mask_numbers = f"sequence(first_month div {_MONTHS_PER_MASK}, last_month div {_MONTHS_PER_MASK})"
    low_bit = f"int(greatest(first_month - mask_no * {_MONTHS_PER_MASK}, 0))"
    high_bit = (
        f"int(least(last_month - mask_no * {_MONTHS_PER_MASK}, {_MONTHS_PER_MASK - 1}))"
    )
    due_mask = f"shiftleft(2L, {high_bit}) - shiftleft(1L, {low_bit})"
    return (
        star["bridge_account_products"]
        .where("effective_from IS NOT NULL")
        .join(usage_billed, "product_id", "left_anti")
        .selectExpr(
            "account_id",
            "product_id",
            f"{month_number(f'date_sub({first_day}, 1)')} + 1 AS first_month",
            f"{month_number(last_day)} AS last_month",
        )
        .where("first_month <= last_month")
        .selectExpr("*", f"explode({mask_numbers}) AS mask_no")
        .selectExpr("account_id", "product_id", "mask_no", f"{due_mask} AS due")
    )


def _filter_misattribution_candidates(
    usage_records: DataFrame, assignments: History
) -> DataFrame:
    """Filter out, during the scan, usage by accounts that were an API key's sole assignee the whole time they used it.

    Records with skewed keys are always kept. Filtering is skipped if there are too many candidate pairs to broadcast.
    """
    pair_columns = ["api_key_id", "usage_account_id"]
    usage_date = f"coalesce(usage_date, {BEFORE_MIN_DATE})"
    usage_periods = aggregate(
        usage_records,
        pair_columns,
        first_day=f"min({usage_date})",
        last_day=f"max({usage_date})",
    )
    ranges = assignments.with_slots(assignments.rows).where("_slots = 1")
    coverage = aggregate(
        skew_join(
            usage_periods,
            ranges.select("api_key_id", "account_id", "range_start", "range_end"),
            "api_key_id",
        ),
        pair_columns,
        is_covered="bool_or(account_id = usage_account_id AND range_start <= first_day AND range_end >= last_day)",
        is_shared="bool_or(NOT account_id <=> usage_account_id AND range_start <= last_day AND range_end >= first_day)",
    )
    pair_hash = F.xxhash64(*pair_columns)
    candidates = materialize(
        coverage.where("is_covered IS NOT TRUE OR is_shared").select(
            pair_hash.alias("_pair")
        )
    )
    if candidates.count() > MAX_BROADCAST_HASHES:
        return usage_records
    return usage_records.join(
        F.broadcast(candidates), pair_hash == F.col("_pair"), "left_semi"
    )
