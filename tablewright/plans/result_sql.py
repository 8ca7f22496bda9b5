"""SQL statements of the named queries' results, for checking them on another engine.

Each ``sql/<query>.sql`` file states, over the input tables registered as
views under their own names, the rows its query must return.  They are
written for DuckDB and used to test the Spark plans, which compute the same
results by different means (aggregations instead of window ranking, binned
range joins instead of correlated subqueries).
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL text stating what query ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def result_sql_names() -> list[str]:
    """Names of the queries that have a SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
