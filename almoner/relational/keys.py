"""Helpers for detecting and filtering out duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr


def filter_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs exactly once. Even exact duplicates are all dropped.

    Uses an aggregation instead of a window, so hot keys are combined map-side before the shuffle.
    """
    first_values = [
        expr(f"first(`{name}`) AS `{name}`") for name in df.columns if name != key
    ]
    grouped = df.groupBy(key).agg(count("*").alias("_rows"), *first_values)
    return grouped.filter(col("_rows") == 1).drop("_rows")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys that occur in more than one row."""
    counts = df.groupBy(key).count()
    return counts.filter((col("count") > 1) & col(key).isNotNull()).select(key)
