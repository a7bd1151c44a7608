"""Month-end close for an existing warehouse, without rebuilding earlier partitions."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from revmart.functions.dates import month_start
from revmart.functions.money import BILLED_USD_SCALE, total
from revmart.marts.facts import SUBSCRIPTION_LINE, RevenueLine
from revmart.marts.hierarchy import build_revenue_rollup
from revmart.marts.staging import stage
from revmart.marts.star import StarSchema, prepare_rollup_for_write
from revmart.operators.frames import aggregate, create_literal_df
from revmart.semantic.model import ROLLUP, SUBSCRIPTIONS
from revmart.sources.table import month_key
from revmart.sources.warehouse import MARTS, Warehouse


def close_months(star: StarSchema, since: date, load_no: int) -> None:
    """Rebuild the subscription fact and its rollup from the current inputs, starting at the month of ``since``.

    Earlier months and undated rows are neither read nor rewritten. A month with no remaining charges becomes
    empty. Rebuilt months are tagged with ``load_no``. Rerun this if it is interrupted.
    """
    star, start_month = star.reopened(), month_key(since)
    stored = (
        month
        for fact in (SUBSCRIPTIONS, ROLLUP)
        for month in star.warehouse.table(MARTS, fact).partitions
    )
    months = star.inputs.months_from(SUBSCRIPTION_LINE.source, start_month) | {
        month for month in stored if month >= start_month
    }
    rebuild_months(star, SUBSCRIPTION_LINE, months, load_no)
    rebuild_rollup_months(star, months)


def rebuild_months(
    star: StarSchema, line: RevenueLine, months: Collection[int], load_no: int
) -> None:
    """Recompute a fact table's ``months`` from the matching input partitions and overwrite them atomically."""
    staged = stage(line.source, star.inputs.read_months(line.source, months))
    star.warehouse.store_partitions(
        MARTS, line.fact, star.fact_to_store(line, staged), months, load_no
    )


def rebuild_rollup_months(
    star: StarSchema, months: Collection[int], hierarchy: DataFrame | None = None
) -> None:
    """Recompute the subscription rollup for ``months``, using ``hierarchy`` if given and the stored one otherwise.

    This is a no-op if the rollup is not materialized, because it is then computed on read.
    """
    if star.is_stored(ROLLUP):
        charges = star.warehouse.table(MARTS, SUBSCRIPTIONS).read(months)
        rollup = build_revenue_rollup(
            charges, star["dim_account_hierarchy"] if hierarchy is None else hierarchy
        )
        star.warehouse.store_partitions(
            MARTS, ROLLUP, prepare_rollup_for_write(rollup), months
        )


def month_summary(warehouse: Warehouse) -> DataFrame:
    """Return each subscription month's row count, USD MRR and the load that last wrote it (1 for a full build)."""
    fact = warehouse.table(MARTS, SUBSCRIPTIONS)
    loads = [
        {"month_key": month, "load_no": load_no or 1}
        for month, load_no in fact.batches.items()
    ]
    monthly_totals = aggregate(
        fact.read_numbered(),
        ["month_key", f"{month_start('billing_month')} AS month"],
        row_count="count(*)",
        total_mrr_usd=total("mrr_amount_usd", BILLED_USD_SCALE),
    )
    summary = monthly_totals.join(
        create_literal_df(warehouse.spark, loads, "month_key int, load_no int"),
        "month_key",
    )
    return summary.select("month", "load_no", "row_count", "total_mrr_usd")
