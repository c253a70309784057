"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, inline, lit, transform

from almoner.functions.columns import ColumnOrName

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def literal_structs(rows: Iterable[Mapping], schema: str) -> Column:
    """Build a literal array of structs via JSON, which stays fast even for many rows."""
    return from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Embed a small table in the query plan. Unlike ``createDataFrame``, needs no Python worker."""
    return spark.range(1, numPartitions=1).select(inline(literal_structs(rows, schema)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), lambda bound: func(bound))[0]


def with_exclusive_prefix_sum(
    df: DataFrame,
    amount: Column,
    *,
    within: str,
    section: Column,
    order: Sequence[ColumnOrName],
    into: str,
) -> DataFrame:
    """Add column ``into`` with the sum of ``amount`` over preceding rows in each ``within`` group.

    ``within`` must not be null. Rows are ordered by ``section`` and then by ``order``. One window
    runs over the rows of each section and another over each group's section totals, so no single
    task has to process a whole group. The input is scanned twice.
    """
    df = df.withColumns({"_section": section, "_amount": amount.cast("bigint")})

    def sum_preceding(
        partition_by: list[str], order_by: Sequence[ColumnOrName]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_amount").over(window) - col("_amount")

    section_keys = [within, "_section"]
    totals_df = df.groupBy(section_keys).agg(F.sum("_amount").alias("_amount"))
    offsets_df = totals_df.select(
        *section_keys, sum_preceding([within], ["_section"]).alias("_start")
    )
    result_df = df.join(offsets_df, section_keys).withColumn(
        into, col("_start") + sum_preceding(section_keys, order)
    )
    return result_df.drop("_section", "_amount", "_start")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup, so a job's shuffle files are deleted as soon as it ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
