"""A synthetic dataset of six accounts over two months, small enough to calculate expected results by hand.

R is a root account with subsidiaries C and X. C has a late-arriving segment change. X churns in January,
leaving its subsidiary Y without an active parent. O is an orphan account with subsidiary P.
"""

from tests.data.files import make_records

JAN, FEB = "2024-01-01", "2024-02-01"

_CURRENCIES = {"R": "USD", "C": "GBP", "O": "EUR", "P": "USD", "X": "USD", "Y": "USD"}
_CHARGES = {
    JAN: {"R": "100", "C": "40", "O": "20", "P": "5", "X": "30", "Y": "7"},
    FEB: {"R": "110", "C": "40", "O": "20", "P": "5", "Y": "7"},
}

TABLES = {
    "raw_accounts": [
        row
        | {
            "contract_currency": _CURRENCIES[row["account_id"]],
            "_source_updated_at": row["valid_from"],
        }
        for row in make_records(
            "account_key account_id account_name segment parent_account_id valid_from valid_to _loaded_at",
            ("1", "R", "Root", "Enterprise", None, JAN, None, JAN),
            ("2", "C", "Child", "SMB", "R", JAN, "2024-01-31", JAN),
            ("3", "C", " Child ", "Mid-Market", " R ", FEB, None, "2024-02-03"),
            ("4", "O", "Orphan", "SMB", "", JAN, None, JAN),
            ("5", "P", None, "SMB", "O", JAN, None, JAN),
            ("6", "X", "Ex", "SMB", "R", JAN, "2024-01-15", JAN),
            ("7", "Y", "Young", "SMB", "X", JAN, None, JAN),
        )
    ],
    "orphan_accounts": make_records("account_id", ("O",)),
    "raw_account_ownership": make_records(
        "ownership_id account_id owner_name region valid_from valid_to",
        ("o1", "R", "Nia", "North America", JAN, None),
        ("o2", "C", "Emil", "EMEA", JAN, None),
        ("o3", "O", "Asha", "APAC", JAN, "2024-01-31"),
        ("o4", "O", "Emil", "EMEA", "2024-01-31", None),
        ("o5", "P", "Asha", "APAC", JAN, None),
        ("o6", "X", "Emil", "EMEA", JAN, "2024-01-15"),
        ("o7", "Y", "Luz", "LATAM", JAN, None),
    ),
    "role_region_map": make_records(
        "role_name region",
        ("EMEA_ROLE", "EMEA"),
        ("EMEA_ROLE", "EMEA"),
        ("NA_ROLE", "North America"),
    ),
    "raw_products": make_records(
        "product_id product_name product_type base_mrr_usd",
        ("core", "Core", "CORE", "50"),
    ),
    "raw_account_products": make_records(
        "bridge_id account_id product_id start_date end_date discount_pct is_bundled",
        ("h1", "R", "core", JAN, "2024-03-31", "0.50", "true"),
    ),
    "raw_subscriptions": make_records(
        "subscription_id account_id product_id billing_month mrr_amount currency created_at",
        *(
            (
                f"{account}-{month}",
                account,
                "core",
                month,
                amount,
                _CURRENCIES[account],
                JAN,
            )
            for month, charges in _CHARGES.items()
            for account, amount in charges.items()
        ),
    ),
    "raw_api_keys": make_records(
        "api_key_id account_id assigned_at revoked_at _reassigned",
        ("key", "X", JAN, "2024-01-20", "False"),
        ("key", "C", "2024-01-21", None, "True"),
    ),
    "raw_usage_daily": make_records(
        "usage_id api_key_id account_id usage_date units_consumed unit_rate currency",
        ("u1", "key", "X", "2024-01-18", "100", "0.002", "USD"),
        ("u2", "key", "C", FEB, "200", "0.005", "GBP"),
        ("u2", "key", "C", FEB, "200", "0.005", "GBP"),
        ("u3", "key", "X", "2024-01-21", "10", "0.001", "USD"),
    ),
    "raw_services_milestones": make_records(
        "milestone_id account_id project_name completed_date revenue_amount currency",
        ("m1", "C", "Launch", "2024-01-31", "1000", "GBP"),
        ("m2", "R", "Audit", "2023-12-31", "500", "USD"),
    ),
    "raw_fx_rates": make_records(
        "rate_id rate_date from_currency to_currency rate_type rate",
        ("r1", JAN, "GBP", "USD", "SPOT", "1.25"),
        ("r2", "2024-01-31", "GBP", "USD", "SPOT", "1.30"),
        ("r3", "2024-01-02", "EUR", "USD", "SPOT", "1.10"),
        ("r4", JAN, "GBP", "USD", "CONTRACT", "1.20"),
    ),
}
