"""Incremental loads of raw rows into an existing warehouse, with the same result as a full rebuild."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.functions.dates import coalesce_end_date, month_start
from revmart.functions.money import METERED_USD_SCALE, sum_or_zero
from revmart.incremental.ledger import LoadLedger, Receipt
from revmart.incremental.month_close import rebuild_months, rebuild_rollup_months
from revmart.incremental.restatement import months_with_changed_rates
from revmart.marts.build import store_mart
from revmart.marts.dimensions import forward_fill_spot_rates
from revmart.marts.facts import (
    REVENUE_LINES,
    SUBSCRIPTION_LINE,
    USAGE_LINE,
    RevenueLine,
)
from revmart.marts.staging import stage
from revmart.marts.star import FACT_REVENUE_USD, MART_SOURCES, StarSchema
from revmart.operators.frames import aggregate, materialize, union_all
from revmart.operators.skew import skew_join
from revmart.semantic.model import ROLLUP, SUBSCRIPTIONS
from revmart.session import run_concurrently
from revmart.sources.raw import RAW_TABLES, ROLE_MAP
from revmart.sources.table import Table, month_key
from revmart.sources.warehouse import MARTS, RAW

# Maps each input table name to its new rows, with all columns as strings.
Load = Mapping[str, DataFrame]

LOADABLE_TABLES = (*RAW_TABLES, "orphan_accounts")

_HIERARCHY = "dim_account_hierarchy"
_FACT_DATE_COLUMNS = {line.fact: line.day for line in REVENUE_LINES} | {
    ROLLUP: SUBSCRIPTION_LINE.day
}


def apply_load(star: StarSchema, load: Load, load_no: int) -> DataFrame:
    """Append ``load`` to the input tables and rebuild the dimensions and monthly fact partitions it may affect.

    Existing fact rows pick up the load's account versions, active flags, key assignments and rates. Raw revenue is
    scanned only for the months being rebuilt. Every mart stays readable and complete throughout. The rebuild scope
    is derived from the load itself, so an interrupted load must be retried before the next one; retries do not
    duplicate rows. A load with a missing column or an unparseable key or flag fails before any of it is written.

    Args:
        load_no: A monotonically increasing load number.

    Returns:
        The changes made by this call, per fact and month: row counts and USD before and after, and rows removed and
        added. Untouched months are aggregated in a single pass, or skipped if a filter selects only changes.

    Raises:
        FileNotFoundError: The marts have not been built.
        ValueError: The load contains the role map or an unknown table, its number was already used for different
            rows, a later load has been applied, or an earlier load is incomplete.
    """
    if not all(map(star.is_stored, MART_SOURCES)):
        raise FileNotFoundError(
            f"Build the marts in {star.warehouse.root} before applying a load"
        )
    if ROLE_MAP in load:
        raise ValueError(
            "A load only adds rows; deliver the role map with replace_access or the command roles"
        )
    if unknown_tables := load.keys() - LOADABLE_TABLES:
        raise ValueError(f"A load cannot hold {sorted(unknown_tables)}")
    last_loads = {
        name: star.inputs.table(RAW, name).last_batch for name in LOADABLE_TABLES
    }
    if any(last is not None and last > load_no for last in last_loads.values()):
        raise ValueError(f"A load after number {load_no} has already been applied")

    spark = star.spark
    before = {fact: star.warehouse.table(MARTS, fact) for fact in _FACT_DATE_COLUMNS}
    receipts = run_concurrently(spark, lambda name: Receipt.of(name, load[name]), load)
    ledger = LoadLedger(star.warehouse)
    ledger.begin(load_no, receipts)
    pending_tables = [name for name in load if last_loads[name] != load_no]
    run_concurrently(
        spark,
        lambda name: star.inputs.extend_input(name, load[name], load_no),
        pending_tables,
    )
    _refresh_affected_marts(
        star.reopened(),
        {name: df for name, df in load.items() if receipts[name].rows},
        load_no,
    )
    ledger.finish()
    return union_all(
        _diff_fact_versions(fact, snapshot, star.warehouse.table(MARTS, fact))
        for fact, snapshot in before.items()
    )


def _refresh_affected_marts(star: StarSchema, load: Load, load_no: int) -> None:
    spark = star.spark
    dimensions = [
        mart
        for mart, sources in MART_SOURCES.items()
        if sources and load.keys() >= set(sources)
    ]
    run_concurrently(spark, lambda mart: store_mart(star, mart), dimensions)
    revalued_months = _months_with_new_rates(star, load)

    def refresh_fact(line: RevenueLine) -> set[int]:
        months = _affected_months(star, line, load, revalued_months)
        rebuild_months(star, line, months, load_no)
        return months

    billing_months = run_concurrently(spark, refresh_fact, REVENUE_LINES)[
        SUBSCRIPTION_LINE
    ]
    if load.keys().isdisjoint({"raw_accounts", "orphan_accounts"}):
        rebuild_rollup_months(star, billing_months)
        return
    # Write the hierarchy last so that a retry can still detect which accounts have moved.
    hierarchy = materialize(star.derive(_HIERARCHY))
    subscriptions = star.warehouse.table(MARTS, SUBSCRIPTIONS)
    pair_counts = aggregate(
        hierarchy.unionByName(star[_HIERARCHY]), hierarchy.columns, tables="count(*)"
    )
    moved_accounts = pair_counts.where("tables = 1").select("account_id").distinct()
    billing_months |= _months_for_accounts(
        subscriptions, moved_accounts, billing_months
    )
    rebuild_rollup_months(star, billing_months, hierarchy)
    star.warehouse.store(MARTS, _HIERARCHY, hierarchy)


def _months_with_new_rates(star: StarSchema, load: Load) -> set[int]:
    if "raw_fx_rates" not in load:
        return set()
    previous_rates = star["stg_fx_rates"].join(
        load["raw_fx_rates"].select("rate_id"), "rate_id", "left_anti"
    )
    return months_with_changed_rates(
        forward_fill_spot_rates(previous_rates, star.settings),
        star["dim_fx_rates_filled"],
    )


def _affected_months(
    star: StarSchema, line: RevenueLine, load: Load, revalued_months: set[int]
) -> set[int]:
    """Return ``revalued_months`` plus months with new rows or with stored rows the load's date ranges may affect."""
    fact = star.warehouse.table(MARTS, line.fact)
    months = set(revalued_months)
    if line.source in load:
        months |= fact.partitions_of(stage(line.source, load[line.source]))
    if "raw_accounts" in load:
        # Charges match an account version only while it is valid; other revenue matches until the next one starts.
        versions = stage("raw_accounts", load["raw_accounts"])
        end = "valid_to" if line is SUBSCRIPTION_LINE else "NULL"
        spans = _date_spans_per_key(versions, "account_id", "valid_from", end)
        months |= _months_in_spans(fact, line.day, spans, "account_id", months)
        if line is SUBSCRIPTION_LINE:
            months |= _months_for_accounts(
                fact,
                _newly_active_accounts(star, versions),
                months,
                "NOT is_active_account",
            )
    if "raw_api_keys" in load and line is USAGE_LINE:
        spans = _date_spans_per_key(
            stage("raw_api_keys", load["raw_api_keys"]),
            "api_key_id",
            "assigned_at",
            "revoked_at",
        )
        months |= _months_in_spans(fact, line.day, spans, "api_key_id", months)
    return months


def _newly_active_accounts(star: StarSchema, versions: DataFrame) -> DataFrame:
    """Return accounts whose current versions all come from the loaded ``versions``. All their charges become active."""
    incoming = versions.where("is_current").select("account_id", "account_key")
    existing = (
        star["stg_accounts"]
        .where("is_current")
        .select(incoming.columns)
        .subtract(incoming)
    )
    return incoming.select("account_id").subtract(existing.select("account_id"))


def _months_for_accounts(
    fact: Table,
    accounts: DataFrame,
    skip_months: Collection[int],
    condition: str = "true",
) -> set[int]:
    """Return the months, excluding ``skip_months``, in which a row for ``accounts`` matches ``condition``.

    The fact table is not read if ``accounts`` is empty.
    """
    if not (candidates := fact.partitions.keys() - skip_months) or accounts.isEmpty():
        return set()
    return fact.partitions_of(
        skew_join(
            fact.read(candidates).where(condition), accounts, "account_id", "left_semi"
        )
    )


def _date_spans_per_key(ranges: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Return the earliest start date and latest end date for each ``key``."""
    return aggregate(
        ranges,
        [key],
        first_day=f"min({start})",
        last_day=f"max({coalesce_end_date(end)})",
    )


def _months_in_spans(
    fact: Table, date_col: str, spans: DataFrame, key: str, skip_months: Collection[int]
) -> set[int]:
    """Return the months with a row inside its key's date span, pruning ``skip_months`` and out-of-range partitions."""
    first_day, last_day = spans.selectExpr("min(first_day)", "max(last_day)").first()
    month_range = (
        range(month_key(first_day), month_key(last_day) + 1) if first_day else ()
    )
    if not (
        candidates := [
            month
            for month in fact.partitions.keys() - skip_months
            if month in month_range
        ]
    ):
        return set()
    is_in_span = F.expr(f"{date_col} BETWEEN first_day AND last_day")
    return fact.partitions_of(
        skew_join(fact.read(candidates), spans, key, "inner").where(is_in_span)
    )


def _diff_fact_versions(fact: str, before: Table, after: Table) -> DataFrame:
    """Compare two versions of a fact, reading each file once. Only rewritten months are compared row by row."""
    group_keys = [
        f"'{fact}' AS fact_name",
        f"{month_start(_FACT_DATE_COLUMNS[fact])} AS month",
    ]
    usd = FACT_REVENUE_USD[fact]
    old, new = before.partitions, after.partitions
    rewritten = {month for month in old | new if old.get(month) != new.get(month)}
    unchanged_summary = aggregate(
        after.read(new.keys() - rewritten),
        group_keys,
        rows_before="count(*)",
        rows_after="count(*)",
        rows_removed="0L",
        rows_added="0L",
        usd_before=sum_or_zero(usd, METERED_USD_SCALE),
        usd_after=sum_or_zero(usd, METERED_USD_SCALE),
    )
    snapshots = (
        table.read(rewritten).withColumn("is_new", F.lit(table is after))
        for table in (before, after)
    )
    row_counts = aggregate(
        union_all(snapshots),
        after.schema.names,
        old_rows="count_if(NOT is_new)",
        new_rows="count_if(is_new)",
        old_usd=f"sum({usd}) FILTER (WHERE NOT is_new)",
        new_usd=f"sum({usd}) FILTER (WHERE is_new)",
    )
    rewritten_summary = aggregate(
        row_counts,
        group_keys,
        rows_before="sum(old_rows)",
        rows_after="sum(new_rows)",
        rows_removed="sum(greatest(old_rows - new_rows, 0))",
        rows_added="sum(greatest(new_rows - old_rows, 0))",
        usd_before=sum_or_zero("old_usd", METERED_USD_SCALE),
        usd_after=sum_or_zero("new_usd", METERED_USD_SCALE),
    )
    return rewritten_summary.unionByName(unchanged_summary)
