"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, VariantType


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all columns of ``df`` into a ``row`` struct and add the given working columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def field(name: str) -> Column:
    """Return an original input column from a packed DataFrame."""
    return F.col("row")[name]


def unpack_rows(df: DataFrame, *kept: str, **results: Column) -> DataFrame:
    """Select the original input columns, followed by the working columns in ``kept`` and the ``results``.

    A working or result column replaces an input column of the same name, keeping its position.
    """
    columns = [(name, field(name)) for name in df.schema["row"].dataType.names]
    columns += [(name, F.col(name)) for name in kept] + list(results.items())
    return df.select(
        *{name.lower(): column.alias(name) for name, column in columns}.values()
    )


def _get_hash_inputs(column: StructField) -> list[Column]:
    """Return a column's hash inputs. Spark's hashes skip nulls at any depth and reject maps and variants."""
    value = F.col(f"`{column.name.replace('`', '``')}`")
    is_primitive = isinstance(column.dataType, AtomicType) and not isinstance(
        column.dataType, VariantType
    )
    return [value.isNull(), value] if is_primitive else [F.to_json(F.struct(value))]


def build_row_key(df: DataFrame, id_column: str) -> Column:
    """Build a non-null join key that distinguishes different rows with a duplicate or null id."""
    content_hash = F.xxhash64(
        *(part for column in df.schema for part in _get_hash_inputs(column))
    )
    return F.struct(F.col(id_column).alias("id"), content_hash.alias("content"))
