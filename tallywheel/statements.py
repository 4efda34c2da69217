"""Reference SQL implementations of the jobs, run with DuckDB over the raw tables.

Each statement lives in an ``sql`` folder next to its job. The tests compare every job with its statement. A
statement declares its dependencies in a ``-- uses: a, b`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

PACKAGES = ("tallywheel.plans", "tallywheel.streaming")
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build a self-contained query, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _read_sql(cte_name)
            for line in USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    for package in PACKAGES:
        path = files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise LookupError(f"There is no SQL statement named {name}.")
