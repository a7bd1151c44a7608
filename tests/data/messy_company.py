"""Randomly generated synthetic exports with deliberate data quality issues.

Values are sampled from small pools, so ties, overlaps, inverted ranges and duplicates are common. Only ids are
kept valid: they are never null, and rows with the same id are exact duplicates.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, timedelta

from revmart.sources.raw import RAW_TABLES
from tests.data.files import Tables, make_records

_HOT_KEY = "hot"
_ACCOUNTS = (
    [_HOT_KEY] * 8 + [f"A{i}" for i in range(30)] + ["a1", "A1 ", "Ä1", "Zed", "", None]
)
_CHAIN = [f"deep{i}" for i in range(40)]
_CYCLE = ["loop0", "loop1", "loop2"]
_ORPHANS = ["A1", "A1", "A2", "A3", "Zed", "lone", "ward", "deep1", "ghost"]
_KEYS = [_HOT_KEY] * 4 + [f"K{i}" for i in range(12)]
_PRODUCTS = ["core", "extra", "market", "retired"]
_INVALID_DATES = [None, "", "n/a", "None", "2023-02-30"]
_INVALID_DATES += ["2024-1-05", " 2024-01-05", "2024-01-05 10:00", "20240105"]
_EDGE_DATES = [
    "1970-01-01",
    "2020-12-31",
    "2021-12-31",
    "2022-01-01",
    "2024-12-31",
    "2025-01-01",
    "2026-01-01",
]
_EDGE_CASE_NUMBERS = [None, "", "nan", "1,250.00", "$40", "\t5"]
_EDGE_CASE_NUMBERS += [" 87.505 ", ".5", "+64", "1.5e2", "-0.005", "0", "1e20"]
_NAMES = ["Acme", " Acme ", "acme", 'Say "hi", twice', "a\\b", "two\nlines", "\ttab"]
_NAMES += ["Ünï 😀", "～", "", "  ", None]
_CURRENCIES = ["USD", "GBP", "EUR"] * 4 + ["CHF", "usd", "GBP ", None]
_REGIONS = ["North America", "EMEA", "APAC", "LATAM"] * 3 + ["emea", "EMEA ", None]
_FLAGS = ["True", "false", "YES", "n", "1", "0", None]
_VALUE_POOLS = {
    "account_id": _ACCOUNTS,
    "parent_account_id": [*_ACCOUNTS, *[None] * 14, " A2 ", "  ", "nobody", "loop1"],
    "api_key_id": _KEYS,
    "product_id": _PRODUCTS * 3 + ["unlisted", None],
    "segment": ["SMB", "Mid-Market", "Enterprise"] * 3 + ["smb", "", None],
    "industry": ["Retail", "Mining", None],
    "product_type": ["CORE", "ADD_ON", "LEGACY", None],
    "owner_type": ["REP", "GLOBAL", "rep", None],
    "region": _REGIONS,
    "billing_type": ["MONTHLY", "ANNUAL", "WEEKLY", None],
    "status": ["ACTIVE", "PAST_DUE", "CANCELLED", None],
    "to_currency": ["USD"] * 8 + ["EUR", None],
    "rate_type": ["SPOT", "CONTRACT"] * 5 + ["spot", None],
    "discount_pct": ["0", "0.12", "0.255", "0.99", "1", "12", "-0.04", "12%", None],
    **dict.fromkeys(["currency", "contract_currency", "from_currency"], _CURRENCIES),
    **dict.fromkeys(["is_current", "is_active", "is_bundled", "_reassigned"], _FLAGS),
}
_MAX_VALUES = {
    "mrr_amount": "9999999999.99",
    "revenue_amount": "9999999999.99",
    "units_consumed": "99999999.9999",
    "unit_rate": "99999.99999",
    "rate": "9999.999999",
    "base_mrr_usd": "259.5",
}
_ROW_COUNTS = {
    "raw_accounts": 110,
    "raw_products": len(_PRODUCTS),
    "raw_account_ownership": 110,
    "raw_api_keys": 40,
    "raw_account_products": 200,
    "raw_fx_rates": 400,
    "raw_subscriptions": 900,
    "raw_usage_daily": 700,
    "raw_services_milestones": 150,
}
_CSV_FIELDS = ["x", " y ", "", "NULL", "null", '"NaN"', '""']
_CSV_FIELDS += ['"a,b"', '"say ""hi"""', 'mid"quote', "back\\slash", "é😀"]
_MALFORMED_CSV_FIELDS = ['"open', '"closed"early', "one,too many"]


def tables(seed: int) -> Tables:
    """Generate all input tables. The output is deterministic for a given ``seed``."""
    rng = random.Random(seed)
    dataset = {
        table: [_random_row(rng, table) for _ in range(count)]
        for table, count in _ROW_COUNTS.items()
    }
    _add_hierarchy_edge_cases(rng, dataset)
    _add_dense_histories(rng, dataset)
    for row in rng.sample(dataset["raw_usage_daily"], 40):
        row["api_key_id"] = rng.choice(["unlisted", "", None])
    for table in dataset.keys() - {"raw_api_keys"}:
        for row_id, row in enumerate(dataset[table], 1):
            row[next(iter(RAW_TABLES[table]))] = str(row_id)
    for row, product in zip(dataset["raw_products"], _PRODUCTS, strict=True):
        row |= {"product_id": product} | (
            {"product_type": "MARKETPLACE"} if product == "market" else {}
        )
    for table in (
        "raw_subscriptions",
        "raw_usage_daily",
        "raw_services_milestones",
        "raw_api_keys",
    ):
        for row in rng.sample(dataset[table], len(dataset[table]) // 8):
            row["account_id"] = rng.choice([*_CHAIN[::7], *_CYCLE, "self", "stranger"])
        dataset[table] += [
            dict(row)
            for row in rng.choices(dataset[table], k=len(dataset[table]) // 10)
        ]
    dataset["orphan_accounts"] = [{"account_id": account} for account in _ORPHANS]
    dataset["role_region_map"] = make_records(
        "role_name region",
        *[("EMEA_ROLE", "EMEA")] * 2,
        ("AMERICAS_ROLE", "North America"),
        ("AMERICAS_ROLE", "LATAM"),
        ("SYSADMIN", "APAC"),
        ("global_role", "LATAM"),
        ("POLAR_ROLE", "Antarctica"),
        ("TRAINEE_ROLE", None),
    )
    dataset["csv_lines"] = _random_csv_lines(rng)
    for rows in dataset.values():
        rng.shuffle(rows)
    return dataset


def _random_row(rng: random.Random, table: str) -> dict:
    return {
        column: _make_value_generator(rng, column)() for column in RAW_TABLES[table]
    }


def _make_value_generator(rng: random.Random, column: str) -> Callable[[], str | None]:
    if column in _VALUE_POOLS:
        return lambda: rng.choice(_VALUE_POOLS[column])
    if column in _MAX_VALUES:
        edge_cases = [*_EDGE_CASE_NUMBERS, _MAX_VALUES[column]]
        return lambda: (
            rng.choice(edge_cases)
            if rng.random() < 0.2
            else f"{rng.uniform(-5, 90):.7f}"
        )
    if column.endswith(("_name", "_hash")):
        return lambda: rng.choice(_NAMES)
    if column in ("valid_to", "revoked_at", "end_date"):
        return lambda: rng.choice(
            [
                None,
                None,
                _random_date(rng),
                _random_date(rng),
                _random_date(rng),
                "9999-12-31",
            ]
        )
    return lambda: _random_date(rng)


def _random_date(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(_INVALID_DATES + _EDGE_DATES)
    year = rng.choice([2023, 2024])
    month = rng.choice([1, 2, 3, 6, 10, 11, 12])
    return (
        date(year, month, 1) + timedelta(rng.choice([0, 0, 0, 0, -1, 1, 14]))
    ).isoformat()


def _add_hierarchy_edge_cases(rng: random.Random, dataset: Tables) -> None:
    """Add a deep chain, a cycle, a self-referencing account, and listed orphans with and without a parent."""
    parents = dict(zip(_CHAIN, [None, *_CHAIN])) | dict(
        zip(_CYCLE, [*_CYCLE[1:], _CYCLE[0]])
    )
    parents |= {"self": "self", "lone": None, "ward": "Guardian", "Guardian": None}
    for account, parent in parents.items():
        version = _random_row(rng, "raw_accounts") | {
            "valid_from": "2021-06-01",
            "valid_to": None,
        }
        dataset["raw_accounts"].append(
            version | {"account_id": account, "parent_account_id": parent}
        )
        dataset["raw_account_ownership"].append(
            _random_row(rng, "raw_account_ownership") | {"account_id": account}
        )


def _add_dense_histories(rng: random.Random, dataset: Tables) -> None:
    """Give one account and one API key enough short date ranges to trigger a time-bucketed join."""
    history_specs = {
        "raw_accounts": ("valid_from", "valid_to", {"account_id": _HOT_KEY}),
        "raw_account_ownership": ("valid_from", "valid_to", {"account_id": _HOT_KEY}),
        "raw_account_products": (
            "start_date",
            "end_date",
            {"account_id": _HOT_KEY, "product_id": "core"},
        ),
        "raw_api_keys": ("assigned_at", "revoked_at", {"api_key_id": _HOT_KEY}),
    }
    for table, (start_col, end_col, keys) in history_specs.items():
        for _ in range(80):
            start = date(2022, 12, 1) + timedelta(rng.randrange(800))
            end = start + timedelta(rng.randrange(-2, 20))
            dataset[table].append(
                _random_row(rng, table)
                | keys
                | {start_col: start.isoformat(), end_col: end.isoformat()}
            )


def _random_csv_lines(rng: random.Random) -> list[dict]:
    known_columns = list(RAW_TABLES["raw_services_milestones"])
    lines = []
    for file_no in range(40):
        columns = rng.choices([*known_columns, "note"], k=rng.choice([1, 3, 8, 9]))
        header = [
            rng.choice([name, name.upper(), f" {name} ", f'"{name}"'])
            for name in columns
        ]
        rows = [
            header,
            *(
                rng.choices(_CSV_FIELDS, k=len(columns))
                for _ in range(rng.randrange(6))
            ),
        ]
        if rng.random() < 0.3:
            rng.choice(rows)[-1] = rng.choice(_MALFORMED_CSV_FIELDS)
        if rng.random() < 0.15:
            rows.append([""])
        first_line = 2 if rng.random() < 0.1 else 1
        lines += [
            (f"file{file_no}.csv", line_no, ",".join(fields))
            for line_no, fields in enumerate(rows, first_line)
        ]
    return make_records(
        "line_id file_name line_no line",
        *((line_id, *line) for line_id, line in enumerate(lines)),
    )
