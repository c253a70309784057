"""Top-k selection and row numbering without shuffling a whole group or table to one partition."""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from almoner.functions.columns import ColumnOrName
from almoner.sources.scratch import materialize_with_metrics


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Each input partition contributes only its local top ``k`` per group. Spark does this
    automatically below its window group limit threshold; otherwise it is done explicitly here.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k >= int(threshold):
        with_partition_id = df.withColumn("_slice", spark_partition_id())
        df = _rank_and_limit(with_partition_id, [*keys, "_slice"], order_by, k).drop(
            "_slice"
        )
    return _rank_and_limit(df, keys, order_by, k)


def nth_in_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], offset: int
) -> DataFrame:
    """Return the row at 0-based ``offset`` in each group, skipping groups that are too small."""
    if offset < 0:
        raise ValueError(f"offset must not be negative, got {offset}")
    ranked = top_k_per_group(df, keys, order_by, offset + 1)
    return ranked.filter(col("rank") > offset).drop("rank")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order_by`` order."""
    return nth_in_group(df, keys, order_by, 0)


def assign_surrogate_ids(
    df: DataFrame, order_by: Sequence[str], *, after: Column | int, into: str
) -> DataFrame:
    """Assign consecutive ids starting at ``after`` + 1, in ascending order with nulls first.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are
    collected to the driver. The numbered rows are materialized, so a retry cannot change their ids.
    Tied rows may span several partitions and get their ids in arbitrary order.
    """
    sorted_df = (
        df.withColumn("_slice", spark_partition_id())
        .repartitionByRange(*order_by, "_slice")
        .sortWithinPartitions(*order_by)
        .drop("_slice")
    )
    # A monotonic id holds the partition id in its upper bits and the row index in its lower 33.
    row_index = monotonically_increasing_id() % (1 << 33)
    indexed = sorted_df.withColumns(
        {"_range": spark_partition_id(), "_place": row_index}
    )
    indexed, metrics = materialize_with_metrics(
        indexed, "numbered", last=zeroifnull(F.max("_range"))
    )

    partition_sizes = (
        dict(indexed.groupBy("_range").count().collect()) if metrics["last"] else {}
    )
    ordered_sizes = (
        partition_sizes.get(partition_id, 0) for partition_id in range(metrics["last"])
    )
    offsets_json = json.dumps(list(itertools.accumulate(ordered_sizes, initial=1)))
    partition_offset = get(from_json(lit(offsets_json), "array<bigint>"), "_range")
    return indexed.withColumn(into, partition_offset + col("_place") + after).drop(
        "_range", "_place"
    )


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
