"""Intermediate tables in the cluster's shared checkpoint folder.

A result used by several downstream steps is materialized there once. This truncates its lineage,
protects it against executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from almoner.session import run_concurrently
from almoner.sources.files import resolve_hadoop_path, save_parquet

_PROCESS_FOLDER_NAME = f"almoner-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in this process's own folder under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_root(spark)}/{_PROCESS_FOLDER_NAME}/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folder. DataFrames returned by jobs may still depend on it."""
    file_system, scratch_path = resolve_hadoop_path(
        spark, f"{_get_checkpoint_root(spark)}/{_PROCESS_FOLDER_NAME}"
    )
    file_system.delete(scratch_path, True)


def materialize(
    rows: DataFrame, purpose: str, split_by: str | None = None
) -> DataFrame:
    """Eagerly write a DataFrame to the scratch folder and return one that reads it back.

    Filters on the boolean column ``split_by`` benefit from partition pruning.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, purpose)
    save_parquet(rows, folder, split_by)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_concurrently(dfs: Sequence[DataFrame], purpose: str) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df, purpose) for df in dfs)
    )


def materialize_with_metrics(
    rows: DataFrame, purpose: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df, purpose), observation.get


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="almoner-"))
    return sc.getCheckpointDir()
