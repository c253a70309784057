"""DELETE, UPDATE, MERGE and INSERT as DataFrame transformations that return the updated table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from almoner.relational.joins import lookup_join


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows that match the condition. Rows where it evaluates to null are kept."""
    return df.filter(~coalesce(condition, lit(False)))


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Update columns in matching rows. The condition and values are evaluated on the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def upsert_columns(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target``, overwriting the supplied columns even with null.

    The key must be unique on both sides. Adds an ``action`` column with the value updated, inserted
    or kept. Columns missing from the target are added to its schema.
    """
    if not set(updates.columns) <= set(target.columns):
        target = union_by_name(target, updates.limit(0))
    update_cols = [name for name in updates.columns if name != key]
    packed_updates = updates.select(key, struct(*update_cols).alias("_new"))
    merged = target.withColumn("_known", lit(True)).join(
        packed_updates, key, "full_outer"
    )
    has_update = col("_new").isNotNull()
    merged = update_where(
        merged, has_update, {name: col("_new")[name] for name in update_cols}
    )
    action = (
        when(~has_update, "kept").when(col("_known"), "updated").otherwise("inserted")
    )
    return merged.select(*target.columns, action.alias("action"))


def replace_key_range(
    target: DataFrame, source: DataFrame, key: str, min_key: int, max_key: int
) -> DataFrame:
    """Replace the target rows with keys from ``min_key`` to ``max_key`` inclusive with ``source``."""
    is_out_of_range = (col(key) < min_key) | (col(key) > max_key) | col(key).isNull()
    return union_by_name(target.filter(is_out_of_range), source)


def find_new_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return source rows whose key is not in the target. Assumes few target rows per key."""
    return lookup_join(source, target.select(key), key, "left_anti")


def insert_if_absent(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Append source rows whose key is not in the target, leaving existing rows unchanged."""
    return union_by_name(target, find_new_rows(target, source, key))
