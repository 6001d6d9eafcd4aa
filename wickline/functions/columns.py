"""Helpers for building DataFrame columns from SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_expressions(**expressions: str) -> list[str]:
    """Alias each expression with its keyword name, for use in ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert each expression to an aliased column, for use in ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(expression) for expression in alias_expressions(**expressions)]


def struct(fields: Iterable[str]) -> str:
    """Build a struct from ``fields``. Structs compare field by field, with nulls first."""
    return f"struct({', '.join(fields)})"


def window_spec(partition_by: Iterable[str], order_by: str) -> str:
    """Build a window specification without a frame, for use in ``OVER (...)``."""
    keys = ", ".join(partition_by)
    return (
        f"PARTITION BY {keys} ORDER BY {order_by}" if keys else f"ORDER BY {order_by}"
    )


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown copies a projected column's expression into the filter. Using a generator prevents this.
    """
    return df.selectExpr(
        "*", f"inline(array({struct(alias_expressions(**expressions))}))"
    )
