"""General-purpose column helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression as a top-level column that Spark evaluates once per row.

    Predicate pushdown copies a plain column's expression into downstream filters. Those filters
    cannot be pushed through a generator, so the value is exploded from a single-element array.
    """
    return F.explode(F.array(expr))


def flatten_key(df: DataFrame, key: str = "_id") -> DataFrame:
    """Flatten the struct column ``key``, placing its fields before the other columns."""
    return df.select(f"{key}.*", *[name for name in df.columns if name != key])


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast the named columns to the given types, preserving column order."""
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    )
