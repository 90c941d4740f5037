"""Reference implementations of the exact queries in DuckDB SQL, written for clarity rather than speed.

Each ``NAME.sql`` reads the input tables as views and may use the shared CTEs in ``terms.sql``.
"""

from __future__ import annotations

from importlib import resources

COMMON_TERMS_NAME = "terms"


def list_defined_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL definition."""
    file_names = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}
        - {COMMON_TERMS_NAME}
    )


def get_query_sql(name: str) -> str:
    """Return a query's reference SQL as a complete statement, including the shared CTEs."""
    return f"WITH RECURSIVE\n{_read_sql_file(COMMON_TERMS_NAME)}\nSELECT * FROM (\n{_read_sql_file(name)})"


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
