"""A single entry point for looking up warehouse tables by name."""

from __future__ import annotations

import copy
import threading
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revmart.marts import dimensions, facts, hierarchy
from revmart.marts.dimensions import MART_VIEWS, VERSION_ORDER
from revmart.marts.facts import (
    REVENUE_LINES,
    SERVICES_LINE,
    SUBSCRIPTION_LINE,
    USAGE_LINE,
    RevenueLine,
)
from revmart.marts.staging import STAGING_VIEWS, staging_name
from revmart.operators.history import History
from revmart.operators.placement import EventPartitioner
from revmart.sources.raw import INPUT_SCHEMAS, ROLE_MAP
from revmart.sources.table import Partitioning, Table, partition_by_month
from revmart.sources.warehouse import MARTS, Warehouse

OWNERSHIP = "dim_account_ownership"


class StarSchema:
    """Provides inputs, staging views and marts by name, e.g. ``star["fact_subscriptions"]``.

    Stored marts are read as of their last build. Other marts are derived from the inputs at query time,
    so the same report runs against either a built warehouse or raw exports.

    Each table is memoized on first access, except for the two access control tables: ownership and the role
    map are reloaded every time. If both directories contain a role map, the more recent one takes precedence.

    Args:
        data_dir: Directory containing the input tables.
        marts_dir: Warehouse directory to read stored marts from. Defaults to ``data_dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, marts_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.inputs = Warehouse(spark, data_dir)
        self.warehouse = Warehouse(spark, marts_dir) if marts_dir else self.inputs
        self.settings = self.warehouse.settings
        self._results: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in (OWNERSHIP, ROLE_MAP):
            return self._open(name)
        return self._once(name, lambda: self._open(name))

    def reopened(self) -> StarSchema:
        """Return a new instance that reflects the current state of the same warehouse."""
        return StarSchema(self.spark, self.inputs.root, self.warehouse.root)

    def with_fixed(self, *history_names: str) -> StarSchema:
        """Return a copy with the named histories (e.g. ``latest_versions``) materialized for reuse across batches."""
        star_copy = copy.copy(self)
        for name in history_names:
            setattr(star_copy, name, getattr(self, name).materialized())
        return star_copy

    def is_stored(self, mart: str) -> bool:
        """Return whether ``mart`` has been built."""
        return self.warehouse.find(MARTS, mart) is not None

    def stored_role_map(self) -> Table | None:
        """Return the most recently ingested role map, or None if it exists only as an export."""
        tables = (
            warehouse.find_input(ROLE_MAP)
            for warehouse in dict.fromkeys([self.warehouse, self.inputs])
        )
        return max(
            filter(None, tables), key=lambda table: table.last_batch or 0, default=None
        )

    def derive(self, mart: str) -> DataFrame:
        """Compute ``mart`` from its upstream tables, even if it is already stored."""
        return MART_TABLES[mart](self)

    def fact(
        self, name: str, versioned: bool = True, with_status: bool = False
    ) -> DataFrame:
        """Return a fact table in the form that is cheapest to query.

        A stored fact includes its partition number as an extra column. A derived fact may omit ``account_key`` to
        skip a join when ``versioned`` is false, and includes ``is_active_account`` only when ``with_status`` is true.
        """
        if table := self.warehouse.find(MARTS, name):
            return self._once(f"numbered {name}", table.read_numbered)
        if name == "fact_subscriptions" and not with_status:
            return self.charges
        return (
            self[name]
            if versioned or name not in _UNVERSIONED_FACTS
            else _UNVERSIONED_FACTS[name](self)
        )

    @cached_property
    def charges(self) -> DataFrame:
        """``fact_subscriptions`` without computing ``is_active_account``, for queries that do not need it."""
        if self.is_stored("fact_subscriptions"):
            return self["fact_subscriptions"]
        return facts.build_versioned_charges(
            self["stg_subscriptions"], self.account_history, self.with_spot_rate
        )

    @cached_property
    def account_history(self) -> History:
        """Account versions as validity ranges per ``account_id``."""
        return History.of(
            self["dim_accounts"], ["account_id"], "valid_from", "valid_to"
        )

    @cached_property
    def account_timelines(self) -> History:
        """Account versions and the gaps between them, with each account's current status."""
        return facts.account_timelines(
            self.account_history, self["dim_accounts_current"]
        )

    @cached_property
    def latest_versions(self) -> History:
        """Account versions for as-of joins, each valid until the next one starts."""
        return self.account_history.as_of("account_key")

    @cached_property
    def key_history(self) -> History:
        """API key assignments as validity ranges per ``api_key_id``."""
        return History.of(
            self["dim_api_keys"], ["api_key_id"], "assigned_at", "revoked_at"
        )

    @property
    def account_chains(self) -> DataFrame:
        """The ancestor path of each active account."""
        accounts = self.current_accounts("parent_account_id")
        orphans = self["orphan_accounts"]
        return self._once(
            "account_chains", lambda: hierarchy.account_chains(accounts, orphans)
        )

    def current_accounts(self, *columns: str) -> DataFrame:
        """Return one row per active ``account_id``, with ``columns`` from ``dim_accounts_current``."""
        open_versions = self["dim_accounts_current"].selectExpr(
            "account_id", *VERSION_ORDER, *columns
        )
        return dimensions.get_current_versions(open_versions).selectExpr(
            "account_id", *columns
        )

    def with_segment(self, df: DataFrame) -> DataFrame:
        """Add the account version's ``segment`` by joining on ``account_key``. Unmatched rows get null."""
        return df.join(
            self["dim_accounts"].selectExpr("account_key", "segment"),
            "account_key",
            "left",
        )

    def with_spot_rate(self, df: DataFrame, date_col: str) -> DataFrame:
        """Add ``usd_rate`` and ``is_gap_filled`` for each row's currency and ``date_col``."""
        return facts.build_spot_rate_lookup(self["dim_fx_rates_filled"], self.settings)(
            df, date_col
        )

    def subscription_fact(self, subscriptions: DataFrame) -> DataFrame:
        """Build ``fact_subscriptions`` rows from staged subscriptions."""
        return facts.subscription_fact(
            subscriptions, self.account_timelines, self.with_spot_rate
        )

    def usage_fact(self, usage: DataFrame, versioned: bool = True) -> DataFrame:
        """Build ``fact_usage_daily`` rows from staged usage records, with ``account_key`` if ``versioned`` is true."""
        priced_df = facts.build_unversioned_usage_fact(
            usage, self.key_history, self.with_spot_rate
        )
        return (
            facts.with_account_version(USAGE_LINE, priced_df, self.latest_versions)
            if versioned
            else priced_df
        )

    def services_fact(self, milestones: DataFrame) -> DataFrame:
        """Build ``fact_services_milestones`` rows from staged milestones."""
        priced_df = facts.build_unversioned_services_fact(
            milestones, self.with_spot_rate
        )
        return facts.with_account_version(
            SERVICES_LINE, priced_df, self.latest_versions
        )

    def fact_to_store(
        self, line: RevenueLine, df: DataFrame, among: DataFrame | None = None
    ) -> DataFrame:
        """Build fact rows from the staged ``df``, partitioned by month with partition numbers, in a single shuffle.

        If a key has too many validity ranges, falls back to one join per history and returns the same rows
        without repartitioning them.

        Args:
            among: A superset of ``df`` that is cheaper to read, used to plan the shuffle.
        """
        build_fact, history_names = _REVENUE_FACTS[line]
        histories = {name: getattr(self, name) for name in history_names}
        if not all(map(EventPartitioner.suits, histories.values())):
            return build_fact(self, df)
        join_keys = [key for history in histories.values() for key in history.keys]
        partitioner = EventPartitioner.of(
            df if among is None else among, join_keys, line.day
        )
        star = copy.copy(self)
        for name, history in histories.items():
            setattr(star, name, partitioner.localized(history))
        return MART_PARTITIONING[line.fact].numbered(
            build_fact(star, partitioner.place(df))
        )

    def mart_to_store(self, mart: str) -> DataFrame:
        """Return the same rows as :meth:`derive`, partitioned so that the write needs no extra shuffle."""
        if line := next((line for line in REVENUE_LINES if line.fact == mart), None):
            return self.fact_to_store(line, self[staging_name(line.source)])
        return (
            prepare_rollup_for_write(self.derive(mart))
            if mart == "fact_hierarchy_rollup"
            else self.derive(mart)
        )

    def _once(self, name: str, factory: Callable[[], DataFrame]) -> DataFrame:
        """Memoize the result of ``factory`` under ``name``. Thread-safe, so concurrent jobs share one result."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._results:
                self._results[name] = factory()
            return self._results[name]

    def _open(self, name: str) -> DataFrame:
        if name == ROLE_MAP and (role_map := self.stored_role_map()):
            return role_map.read()
        if name in INPUT_SCHEMAS:
            return self.inputs.read_input(name)
        if view := STAGING_VIEWS.get(name) or MART_VIEWS.get(name):
            return view.over(self[view.source])
        table = self.warehouse.find(MARTS, name)
        return table.read() if table else self.derive(name)


def prepare_rollup_for_write(rollup: DataFrame) -> DataFrame:
    """Add partition numbers and sort the rollup within its existing partitions, without a shuffle.

    The aggregation already distributes rows evenly across tasks. Each task writes one file per month.
    """
    partitioning = MART_PARTITIONING["fact_hierarchy_rollup"]
    return partitioning.numbered(rollup).sortWithinPartitions(
        partitioning.column, "ancestor_id"
    )


MART_TABLES: dict[str, Callable[[StarSchema], DataFrame]] = {
    "dim_accounts": lambda star: dimensions.build_account_versions(
        star["stg_accounts"]
    ),
    "dim_account_hierarchy": lambda star: hierarchy.build_closure_table(
        star.account_chains, star["orphan_accounts"]
    ),
    "dim_account_ownership": lambda star: dimensions.build_ownership_history(
        star["stg_account_ownership"]
    ),
    "dim_api_keys": lambda star: dimensions.build_key_assignments(star["stg_api_keys"]),
    "dim_products": lambda star: star["stg_products"],
    "bridge_account_products": lambda star: dimensions.build_product_holdings(
        star["stg_account_products"]
    ),
    "dim_date": lambda star: dimensions.build_calendar(star.spark, star.settings),
    "dim_fx_rates": lambda star: dimensions.get_usd_rates(
        star["stg_fx_rates"], "SPOT"
    ).drop("rate_id"),
    "dim_fx_rates_filled": lambda star: dimensions.forward_fill_spot_rates(
        star["stg_fx_rates"], star.settings
    ),
    "fact_subscriptions": lambda star: star.subscription_fact(
        star["stg_subscriptions"]
    ),
    "fact_usage_daily": lambda star: star.usage_fact(star["stg_usage_daily"]),
    "fact_services_milestones": lambda star: star.services_fact(
        star["stg_services_milestones"]
    ),
    "fact_hierarchy_rollup": lambda star: hierarchy.build_revenue_rollup(
        star.charges, star["dim_account_hierarchy"]
    ),
}

# The upstream input tables and marts of each mart. Entries are in topological order.
MART_SOURCES = {
    "dim_accounts": ("raw_accounts",),
    "dim_fx_rates_filled": ("raw_fx_rates",),
    "dim_api_keys": ("raw_api_keys",),
    "dim_account_hierarchy": ("dim_accounts", "orphan_accounts"),
    "fact_subscriptions": ("raw_subscriptions", "dim_accounts", "dim_fx_rates_filled"),
    "fact_usage_daily": (
        "raw_usage_daily",
        "dim_accounts",
        "dim_fx_rates_filled",
        "dim_api_keys",
    ),
    "dim_account_ownership": ("raw_account_ownership",),
    "dim_products": ("raw_products",),
    "bridge_account_products": ("raw_account_products",),
    "dim_date": (),
    "dim_fx_rates": ("raw_fx_rates",),
    "fact_services_milestones": (
        "raw_services_milestones",
        "dim_accounts",
        "dim_fx_rates_filled",
    ),
    "fact_hierarchy_rollup": ("fact_subscriptions", "dim_account_hierarchy"),
}

# The method that builds each revenue fact from staged rows, and the histories it joins to.
_REVENUE_FACTS = {
    SUBSCRIPTION_LINE: (StarSchema.subscription_fact, ("account_timelines",)),
    USAGE_LINE: (StarSchema.usage_fact, ("key_history", "latest_versions")),
    SERVICES_LINE: (StarSchema.services_fact, ("latest_versions",)),
}

_UNVERSIONED_FACTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    USAGE_LINE.fact: lambda star: star.usage_fact(
        star["stg_usage_daily"], versioned=False
    ),
    SERVICES_LINE.fact: lambda star: facts.build_unversioned_services_fact(
        star["stg_services_milestones"], star.with_spot_rate
    ),
}

# Facts are partitioned by month, so that queries can prune partitions and refreshes can overwrite them.
MART_PARTITIONING: dict[str, Partitioning] = {
    **{line.fact: partition_by_month(line.day) for line in REVENUE_LINES},
    "fact_hierarchy_rollup": partition_by_month("billing_month"),
}

# The USD revenue column of each fact table.
FACT_REVENUE_USD = {
    **{line.fact: line.revenue_usd for line in REVENUE_LINES},
    "fact_hierarchy_rollup": "mrr_amount_usd_with_subs",
}
