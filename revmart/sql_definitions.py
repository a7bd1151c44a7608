"""Reference implementations of the jobs in plain DuckDB SQL.

Each ``.sql`` file in a package's ``sql`` folder defines the expected output of the job with the same name,
and the tests compare the Spark results against it. A file may select from any other by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def sql_definition(name: str, *extra_folders: Path) -> str:
    """Build a self-contained query for ``name`` over the input tables, with its dependencies inlined as CTEs."""
    sql_files = {
        file.stem: file
        for folder in (_PACKAGE, *extra_folders)
        for file in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = sql_files[cte_name].read_text()
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = query

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
