"""Column profiling for legacy tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, isnull, lit, posexplode, when

from almoner.functions.columns import alias_columns
from almoner.functions.dates import is_known_date
from almoner.functions.text import is_blank
from almoner.relational.rewrite import union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, empty and distinct counts and max length per string and date column.

    Counts are pre-aggregated by column and value before the shuffle, so exact distinct counts for
    all columns take one pass and frequent values do not cause skew.
    """
    metrics_by_type = {
        "string": (is_blank("value"), F.length("value")),
        "date": (~is_known_date("value"), lit(None).cast("int")),
    }
    profiles = []
    for data_type, (is_empty, length) in metrics_by_type.items():
        column_names = [name for name, dtype in df.dtypes if dtype == data_type]
        if not column_names:
            continue
        unpivoted = df.select(
            posexplode(array(column_names)).alias("position", "value")
        )
        value_counts = unpivoted.groupBy("position", "value").count()
        # Add a zero-count row per column so that an empty table still produces a profile.
        zero_counts = df.sparkSession.range(len(column_names), numPartitions=1).select(
            alias_columns(position=col("id").cast("int"), count=lit(0))
        )
        profile = (
            union_by_name(value_counts, zero_counts)
            .groupBy(get(lit(column_names), "position").alias("column_name"))
            .agg(
                F.sum("count").alias("row_count"),
                F.sum(when(isnull("value"), col("count"))).alias("null_count"),
                F.sum(when(is_empty, col("count")).otherwise(0)).alias("empty_count"),
                count("value").alias("distinct_count"),
                F.max(length).alias("max_length"),
            )
        )
        profiles.append(profile)
    return union_by_name(*profiles)
