"""Reference SQL for cross-checking query results against DuckDB.

Each package stores its statements in its ``sql`` folder. They read the input tables as views of the same names, and
may use the common table expressions in ``shared_views.sql``.
"""

from __future__ import annotations

from importlib.resources import files


def with_shared_views(query: str) -> str:
    """Prepend the shared CTEs to a query to make it self-contained."""
    return f"{(files('tripstrata') / 'shared_views.sql').read_text()}SELECT * FROM (\n{query.strip()}\n)"


def statement(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` with the shared CTEs prepended."""
    return with_shared_views(
        (files("tripstrata") / package / "sql" / f"{name}.sql").read_text()
    )
