"""DuckDB reference implementations of the queries, used by the tests to compute expected results.

They use plain joins over individual months and rows, so they share no logic with the Spark plans. Each ``.sql``
file is named after the relation it computes and can select from any other file by name. A ``{{name}}`` placeholder
expands to that file's full statement, so it can be reused with different inputs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent


def build_statement(name: str, *extra_folders: Path) -> str:
    """Build a query over the raw tables from the SQL file ``name``, including its dependencies as CTEs."""
    sql_files = {
        path.stem: path
        for folder in (SQL_FOLDER, *extra_folders)
        for path in folder.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = sql_files[relation].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = re.sub(
            r"\{\{(\w+)\}\}", lambda match: build_statement(match[1]), sql
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
