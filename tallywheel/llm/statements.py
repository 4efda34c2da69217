"""DuckDB reference SQL for some corpus jobs. The tests compare job output against these queries."""

from importlib.resources import files


def load_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
