"""Jobs that write the marts, either all in dependency order or one at a time.

Each job reads the input tables in ``data_dir`` and writes to the warehouse directory ``output_dir``, which defaults
to a scratch directory under ``spark.checkpoint.dir`` with its own catalog names. Each table is fully and atomically
overwritten, so an interrupted job is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from revmart.functions.money import METERED_USD_SCALE, cast_to_total, total
from revmart.marts.dimensions import MART_VIEWS
from revmart.marts.star import (
    FACT_REVENUE_USD,
    MART_PARTITIONING,
    MART_SOURCES,
    MART_TABLES,
    StarSchema,
)
from revmart.operators.frames import union_all
from revmart.session import resolve_output_folder, run_concurrently
from revmart.sources.table import Table
from revmart.sources.warehouse import MARTS, Warehouse


def marts_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema and return the row count of each stored mart and the USD total of each fact."""
    star = build_marts(spark, data_dir, resolve_output_folder(spark, output_dir))
    return union_all(
        _summarize_mart(name, star[name]) for name in (*MART_TABLES, *MART_VIEWS)
    )


def build_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    marts: Collection[str] = tuple(MART_TABLES),
) -> StarSchema:
    """Write ``marts`` and their upstream marts concurrently in dependency order, then publish their views."""
    required = set(marts)
    for name in reversed(MART_SOURCES):
        required.update(MART_SOURCES[name] if name in required else ())
    star = StarSchema(spark, data_dir, output_dir)
    build_order = [name for name in MART_SOURCES if name in required]
    run_concurrently(
        spark, lambda name: store_mart(star, name), build_order, after=MART_SOURCES
    )
    _publish_views(star.warehouse, required)
    return star


def open_marts(
    spark: SparkSession,
    data_dir: str,
    marts: Collection[str],
    output_dir: str | None = None,
) -> StarSchema:
    """Return a star schema with ``marts`` stored and registered in the catalog.

    Uses ``data_dir`` if it contains all of them. Otherwise uses ``output_dir`` and builds only the missing marts.
    """
    star = StarSchema(spark, data_dir)
    if not all(map(star.is_stored, marts)):
        star = StarSchema(spark, data_dir, resolve_output_folder(spark, output_dir))
    warehouse = star.warehouse
    stored_marts = set(filter(star.is_stored, marts))
    run_concurrently(
        spark,
        lambda mart: warehouse.register(MARTS, mart, warehouse.table(MARTS, mart)),
        stored_marts,
    )
    _publish_views(warehouse, stored_marts)
    return build_marts(spark, data_dir, warehouse.root, set(marts) - stored_marts)


def rebuild_mart(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild one mart and return its rows. Upstream marts are computed unless they are stored in ``data_dir``."""
    target = Warehouse(spark, resolve_output_folder(spark, output_dir))
    return store_mart(StarSchema(spark, data_dir), name, target).read()


def dim_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all account versions, with non-null effective end dates and a flag for backdated changes."""
    return rebuild_mart(spark, "dim_accounts", data_dir, output_dir)


def dim_accounts_current(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current account versions as a view over ``dim_accounts``, building that table if it is missing."""
    target = Warehouse(spark, resolve_output_folder(spark, output_dir))
    if accounts_table := target.find(MARTS, "dim_accounts"):
        target.register(MARTS, "dim_accounts", accounts_table)
    else:
        store_mart(StarSchema(spark, data_dir), "dim_accounts", target)
    target.publish_view(
        MARTS,
        "dim_accounts_current",
        MART_VIEWS["dim_accounts_current"],
        source_layer=MARTS,
    )
    return spark.table(f"{target.database(MARTS)}.dim_accounts_current")


def dim_account_ownership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the owner and region history used by the row-level security policy."""
    return rebuild_mart(spark, "dim_account_ownership", data_dir, output_dir)


def dim_api_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history of API key assignments to accounts."""
    return rebuild_mart(spark, "dim_api_keys", data_dir, output_dir)


def dim_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed product catalog."""
    return rebuild_mart(spark, "dim_products", data_dir, output_dir)


def bridge_account_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the effective-dated many-to-many bridge table between accounts and products."""
    return rebuild_mart(spark, "bridge_account_products", data_dir, output_dir)


def dim_fx_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the spot rates to USD as published, including gaps and corrections."""
    return rebuild_mart(spark, "dim_fx_rates", data_dir, output_dir)


def dim_fx_rates_filled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a daily series of spot rates, forward-filling gaps with the last published rate."""
    return rebuild_mart(spark, "dim_fx_rates_filled", data_dir, output_dir)


def dim_account_hierarchy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current account hierarchy as a closure table, with listed orphans under ``UNKNOWN``."""
    return rebuild_mart(spark, "dim_account_hierarchy", data_dir, output_dir)


def fact_subscriptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly recurring charges, with USD amounts and the account version as of the billing date."""
    return rebuild_mart(spark, "fact_subscriptions", data_dir, output_dir)


def fact_usage_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily usage, priced and converted to USD, with its account version and API key assignment."""
    return rebuild_mart(spark, "fact_usage_daily", data_dir, output_dir)


def fact_services_milestones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write services revenue, with the account version and USD amount as of the completion date."""
    return rebuild_mart(spark, "fact_services_milestones", data_dir, output_dir)


def fact_hierarchy_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each account's recurring revenue, including that of all its subsidiaries."""
    return rebuild_mart(spark, "fact_hierarchy_rollup", data_dir, output_dir)


def store_mart(star: StarSchema, name: str, target: Warehouse | None = None) -> Table:
    """Recompute one mart and write it to ``target``, which defaults to the star schema's warehouse."""
    return (target or star.warehouse).store(
        MARTS, name, star.mart_to_store(name), MART_PARTITIONING.get(name)
    )


def _publish_views(warehouse: Warehouse, marts: Collection[str]) -> None:
    for name, view in MART_VIEWS.items():
        if view.source in marts:
            warehouse.publish_view(MARTS, name, view, source_layer=MARTS)


def _summarize_mart(name: str, df: DataFrame) -> DataFrame:
    revenue_col = FACT_REVENUE_USD.get(name)
    total_usd = (
        total(revenue_col, METERED_USD_SCALE)
        if revenue_col
        else cast_to_total("NULL", METERED_USD_SCALE)
    )
    kind = "view" if name in MART_VIEWS else "table"
    return df.selectExpr(
        f"'{name}' AS mart_name",
        f"'{kind}' AS kind",
        "count(*) AS row_count",
        f"{total_usd} AS total_usd",
    )
