"""Restatement of stored USD amounts for late-arriving or corrected exchange rates."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from revmart.functions.dates import month_start
from revmart.functions.money import METERED_USD_SCALE, subtract, total
from revmart.incremental.merge import filter_new_rows
from revmart.incremental.month_close import rebuild_rollup_months
from revmart.marts.build import store_mart
from revmart.marts.facts import REVENUE_LINES, RevenueLine
from revmart.marts.star import StarSchema
from revmart.operators.frames import aggregate, union_all
from revmart.session import run_concurrently
from revmart.sources.table import partition_by_month
from revmart.sources.versions import VersionedFolder
from revmart.sources.warehouse import AUDIT, MARTS


def restate(star: StarSchema, raw_rates: DataFrame) -> DataFrame:
    """Append new rates from ``raw_rates`` to the inputs and recompute USD amounts for months whose rates changed.

    Amounts are recomputed from the stored facts, so no account or key lookups are needed. The rate marts, rollup
    and catalog are updated too. Pending months are recorded before any mart changes, so the next call completes an
    interrupted run regardless of the rates it is given.

    Returns:
        A summary of the amounts restated by this call, per revenue line, currency and month.
    """
    inputs = star.inputs
    inputs.extend_input(
        "raw_fx_rates",
        filter_new_rows(raw_rates, ["rate_id"], inputs.input_table("raw_fx_rates")),
    )

    star = star.reopened()
    pending = VersionedFolder(
        star.spark, f"{star.warehouse.root}/{AUDIT}/months_to_restate"
    )
    months = months_with_changed_rates(
        star["dim_fx_rates_filled"], star.derive("dim_fx_rates_filled")
    )
    months.update(pending.manifest["months"] if pending.is_published else ())
    pending.publish({"months": sorted(months)})
    run_concurrently(
        star.spark,
        lambda mart: store_mart(star, mart),
        ["dim_fx_rates", "dim_fx_rates_filled"],
    )

    updated_star = star.reopened()
    reports = run_concurrently(
        star.spark,
        lambda line: _restate_usd_amounts(updated_star, line, months),
        REVENUE_LINES,
    )
    rebuild_rollup_months(updated_star, months)
    pending.publish({"months": []})
    return union_all(reports.values())


def months_with_changed_rates(before: DataFrame, after: DataFrame) -> set[int]:
    """Return the month keys for which two forward-filled rate tables differ."""
    rate_counts = aggregate(
        before.unionByName(after), ["currency", "rate_date", "rate"], tables="count(*)"
    )
    months = (
        rate_counts.where("tables = 1")
        .selectExpr(partition_by_month("rate_date").expression)
        .distinct()
    )
    return {month for (month,) in months.collect()}


def _restate_usd_amounts(
    star: StarSchema, line: RevenueLine, months: Collection[int]
) -> DataFrame:
    def convert_to_usd(df: DataFrame) -> DataFrame:
        return line.in_usd(
            df.drop(*(f"{amount}_usd" for amount in line.amounts)), star.with_spot_rate
        )

    fact = star.warehouse.table(MARTS, line.fact)
    converted = convert_to_usd(
        fact.read(months).selectExpr("*", f"{line.revenue_usd} AS usd_before")
    )
    fact.rewrite_partitions(lambda df: convert_to_usd(df).select(*line.columns), months)
    star.warehouse.register(MARTS, line.fact, fact)
    restated = aggregate(
        converted.where(f"{line.revenue_usd} IS DISTINCT FROM usd_before"),
        [
            f"'{line.name}' AS revenue_line",
            "currency",
            f"{month_start(line.day)} AS month",
        ],
        restated_rows="count(*)",
        usd_before=total("usd_before", METERED_USD_SCALE),
        usd_after=total(line.revenue_usd, METERED_USD_SCALE),
    )
    change_expr = subtract("usd_after", "usd_before", scale=METERED_USD_SCALE)
    return restated.selectExpr("*", f"{change_expr} AS usd_change")
