"""Unoptimised DuckDB reference SQL for queries whose full result can be expressed in SQL."""

from pathlib import Path


def get_sql_definition(query_name: str) -> str:
    """Return the SQL for the named function in `queries`, written against views of its tables."""
    return (
        Path(__file__)
        .with_name("sql")
        .joinpath(f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )
