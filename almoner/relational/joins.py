"""Joins that stay parallel when the join keys are heavily skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    floor,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    unix_date,
    xxhash64,
)

from almoner.relational.ranking import first_per_key
from almoner.sources.scratch import materialize, materialize_with_metrics

MAX_MAP_BYTES = 1 << 20
TILE_ROWS = 2000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with arbitrarily skewed keys to a lookup table that has few rows per key.

    ``how`` is left, inner, left_semi or left_anti. The strategy depends on the session's broadcast
    threshold. A small lookup uses a regular join, which Spark broadcasts. If ``rows`` is small, a
    large lookup is first filtered to the matching keys to avoid shuffling it. If both sides are
    large, adaptive query execution (AQE) splits the skewed partitions without an extra pass over
    the data. Keys are counted and hot keys salted only when AQE skew handling is disabled.
    """
    keys = [on] if isinstance(on, str) else list(on)
    broadcast_threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    if _get_input_bytes(rows) <= broadcast_threshold:
        if how != "inner" and _get_input_bytes(lookup) > broadcast_threshold:
            lookup = lookup.join(rows.select(keys).distinct(), keys, "left_semi")
    elif _estimate_size_bytes(lookup) > broadcast_threshold:
        join_fn = (
            _splittable_join
            if _is_skew_join_enabled(rows.sparkSession)
            else _salted_join
        )
        return join_fn(rows, lookup, keys, how)
    return rows.join(lookup, keys, how)


def broadcast_map_join(rows: DataFrame, mapping: DataFrame, on: str) -> DataFrame:
    """Left join to a manually maintained mapping table, broadcasting it if its files are small.

    The broadcast hint applies even when auto-broadcast is disabled, so that a table is not
    shuffled just to look up a few dozen entries.
    """
    if _get_input_bytes(mapping) <= MAX_MAP_BYTES:
        return rows.join(broadcast(mapping), on, "left")
    return lookup_join(rows, mapping, on)


def flag_key_exists(rows: DataFrame, keys: DataFrame, into: str) -> DataFrame:
    """Add a boolean column ``into``: whether the row's key is in ``keys``, which must be distinct."""
    flagged = lookup_join(rows, keys.withColumn(into, lit(True)), keys.columns)
    return flagged.withColumn(into, col(into).isNotNull())


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    *,
    date: str,
    event_date: str,
    max_days: int,
) -> DataFrame:
    """Join each row to the latest event with the same key 0 to ``max_days`` before its date.

    ``events`` must have at most one row per key and date. The range join runs on distinct dates,
    bucketed by the lookback window, so the work per key is bounded by the number of dates rather
    than the number of rows.
    """
    key_dates = rows.select(*on, date).dropna().distinct()
    date_bucket = floor(unix_date(date) / (max_days + 1))
    key_dates = key_dates.withColumn(
        "_stretch", explode(array(date_bucket - 1, date_bucket))
    )
    events = events.withColumn(
        "_stretch", floor(unix_date(event_date) / (max_days + 1))
    )
    candidates = key_dates.join(events, [*on, "_stretch"]).drop("_stretch")
    candidates = candidates.filter(datediff(date, event_date).between(0, max_days))
    return lookup_join(
        rows, first_per_key(candidates, [*on, date], [desc(event_date)]), [*on, date]
    )


def tile_skewed_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Partition the distinct rows of keys that are skewed on both sides into tiles.

    Returns both sides and the tile key columns. Every pair of rows with the same join key lands in
    exactly one tile of at most about ``tile_rows`` by ``tile_rows``, and the tiles are distributed
    across all shuffle partitions. Both inputs are read more than once, so they should be
    materialized.
    """
    tile_key = [*on, "_row", "_column"]

    def count_buckets(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy(*on).agg(ceil(F.count("*") / tile_rows).alias(f"{axis}s"))

    grid = materialize(
        count_buckets(left, "_row").join(count_buckets(right, "_column"), list(on)),
        "tiles",
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        tiled = lookup_join(df, grid, on, "inner").select(
            *df.columns,
            pmod(xxhash64(*df.columns), f"{hash_axis}s").alias(hash_axis),
            explode(sequence(lit(0), col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )
        # An explicit partition count stops AQE from coalescing these small but costly partitions.
        return tiled.repartition(get_shuffle_partitions(df.sparkSession), *tile_key)

    return (
        assign_tiles(left, "_row", "_column"),
        assign_tiles(right, "_column", "_row"),
        tile_key,
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join via :func:`tile_skewed_keys`, for many-to-many joins with a large fan-out."""
    left, right, tile_key = tile_skewed_keys(left, right, on, tile_rows)
    return left.join(right, tile_key).drop(*tile_key[len(on) :])


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(setting).lower() == "true" for setting in settings)


def _splittable_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with a dedicated shuffle on each side so that AQE can split skewed partitions.

    AQE never splits a join that shares its partitioning with an upstream or downstream aggregation,
    and most lookups are aggregations. Adding the key hash as an extra join key prevents that reuse.
    """
    key_hash = _key_hash(rows, keys)
    rows, lookup = (df.withColumn("_key_hash", key_hash) for df in (rows, lookup))
    return rows.join(lookup, [*keys, "_key_hash"], how).drop("_key_hash")


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join after salting hot keys, including null: those with more rows than an average partition.

    There are always fewer hot keys than shuffle partitions. Each gets one salt value per
    partition's worth of rows.
    """
    key_hash = _key_hash(rows, keys)
    key_counts, metrics = materialize_with_metrics(
        rows.groupBy(key_hash.alias("key_hash")).count(),
        "key-counts",
        rows=F.sum("count"),
    )
    rows_per_partition = (metrics["rows"] or 0) / get_shuffle_partitions(
        rows.sparkSession
    )
    hot_keys = dict(key_counts.filter(col("count") > rows_per_partition).collect())
    if not hot_keys:
        return rows.join(lookup, keys, how)

    hot_hashes = lit(list(hot_keys)).cast("array<bigint>")
    salt_counts = map_from_arrays(
        hot_hashes,
        lit([math.ceil(count / rows_per_partition) for count in hot_keys.values()]),
    )
    num_salts = coalesce(try_element_at(salt_counts, key_hash), lit(1))
    # Hashing the id columns spreads distinct rows, and the input partition id spreads exact
    # duplicates. Unlike a random salt, both are stable across task retries.
    id_cols = [
        name for name, data_type in rows.dtypes if data_type in ("int", "bigint")
    ]
    salt = pmod(
        F.hash(lit(0), *id_cols).cast("bigint") + spark_partition_id(), num_salts
    ).cast("int")
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _key_hash(rows: DataFrame, keys: list[str]) -> Column:
    """Hash the join keys consistently on both sides, even if their types differ in width."""
    return xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))


def _get_input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's input files."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        scans.apply(index).computeStats().sizeInBytes() for index in range(scans.size())
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to decide whether to broadcast."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
