"""Reference SQL for a set of the queries, written for DuckDB over the same tables.

Each ``sql/<query>.sql`` file states in plain SQL what one query returns,
reading the tables as views named after them. The tests run both and
compare; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Queries that have reference SQL."""
    folder = resources.files("skyledger.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one query."""
    return (resources.files("skyledger.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
