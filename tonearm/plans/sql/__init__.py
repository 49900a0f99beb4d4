"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``NAME.sql`` file computes the result of the query ``NAME`` over the
raw tables ``song_info`` and ``artist_terms``. The test suite runs them in
DuckDB and compares with the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def query_sql(name: str) -> str:
    """The reference SQL text of one query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
