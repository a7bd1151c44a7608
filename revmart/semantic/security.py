"""Region-based row-level security.

A role can read the full history of the accounts that its regions currently own. Bypass roles can read all rows, and
any other role gets none. This is only a query-time filter: it cannot stop anyone with direct access to the files.

A warehouse has one role map. Like the secured views, every query here uses the role map and account ownership
as stored at query time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.marts.star import OWNERSHIP, StarSchema
from revmart.operators.skew import skew_join
from revmart.semantic.model import ROLLUP, SERVICES, SUBSCRIPTIONS, USAGE
from revmart.sources.raw import ROLE_MAP

# For each fact, the column identifying the account whose ownership determines row visibility.
SECURED_COLUMNS = {
    SUBSCRIPTIONS: "account_id",
    USAGE: "account_id",
    SERVICES: "account_id",
    ROLLUP: "ancestor_id",
}


def require_role(role: str | None) -> None:
    """Raise if ``role`` is missing, so that omitting it never exposes all rows."""
    if not role:
        raise ValueError("A role is required to read facts")


class RowPolicy:
    """Determines which accounts a role can access, based on current ownership and the role-to-region map."""

    def __init__(self, star: StarSchema) -> None:
        self._star = star

    def restricts(self, role: str) -> bool:
        """Return whether ``role`` is subject to row filtering."""
        require_role(role)
        return role not in self._star.settings.bypass_roles

    def account_regions(self) -> DataFrame:
        """Return the distinct ``account_id`` and ``region`` pairs from current ownership records."""
        return self._open_ownership().distinct()

    def grants(self) -> DataFrame:
        """Return the distinct ``role_name`` and ``account_id`` pairs for which a region grants access."""
        role_accounts = self._open_ownership().join(self._star[ROLE_MAP], "region")
        return role_accounts.selectExpr("role_name", "account_id").distinct()

    def apply(self, df: DataFrame, role: str, column: str = "account_id") -> DataFrame:
        """Filter ``df`` to the rows visible to ``role``, without adding or removing duplicates."""
        if not self.restricts(role):
            return df
        # Spark knows that a semi join adds no rows, so it can filter at the scan when the ownership table is small.
        role_regions = self._star[ROLE_MAP].where(F.col("role_name") == role)
        owned_accounts = self._open_ownership().join(
            role_regions, "region", "left_semi"
        )
        visible_accounts = owned_accounts.selectExpr(
            f"account_id AS {column}"
        ).distinct()
        return skew_join(df, visible_accounts, column, "left_semi")

    def secured(self, fact: str, role: str, versioned: bool = True) -> DataFrame:
        """Return the rows of ``fact`` visible to ``role``. If not ``versioned``, ``account_key`` may be absent.

        The rollup is filtered by ancestor after it is built, so a visible ancestor's totals include
        subsidiaries in other regions.
        """
        if self.applies_to_readings(fact, role):
            return self._star.usage_fact(
                self.apply(self._star["stg_usage_daily"], role), versioned
            )
        return self.apply(self._star[fact], role, SECURED_COLUMNS[fact])

    def applies_to_readings(self, fact: str, role: str) -> bool:
        """Return whether to filter staged usage before deriving the fact, which avoids shuffling hidden rows."""
        return self.restricts(role) and fact == USAGE and not self._star.is_stored(fact)

    def _open_ownership(self) -> DataFrame:
        return (
            self._star[OWNERSHIP]
            .where("is_current")
            .select("account_id", "region")
            .dropna()
        )
