"""Helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``groupBy`` and ``agg``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so downstream filters reuse its result.

    Otherwise the optimizer inlines the whole expression into every filter it pushes down.
    """
    return explode(array(value))
