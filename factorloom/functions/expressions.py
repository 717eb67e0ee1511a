"""Helpers for using SQL expression strings with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``select`` or ``agg``, aliased by their keyword names."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def array_of(expressions: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(expressions)})"


def require_columns(rows: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Fail fast with a ``ValueError`` listing any required columns missing from the table."""
    missing = [column for column in required if column not in rows.columns]
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")
