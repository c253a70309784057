"""Helpers for reading a landing folder as a stream and starting checkpointed queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from almoner.schemas import TABLES
from almoner.sources.files import list_folder
from almoner.sources.store import StoredTable

# These jobs accept arbitrarily late data, so their state has no watermark and grows with the
# number of distinct keys. RocksDB keeps it off-heap and checkpoints only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Inbox:
    """A landing folder for one table's Parquet files, with its rate limit and trigger settings.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running. Without one it processes
    the available files and stops. ``state_partitions`` overrides the session's shuffle partition
    count, which is sized for full tables; it cannot be changed after the stream's first start.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the folder as a streaming DataFrame with the declared schema of ``table_name``."""
        reader = spark.readStream.schema(TABLES[table_name])
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        return reader.parquet(self.folder)


def start_query(
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    source: Inbox,
    *tables: StoredTable,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` per micro-batch, with a label stable across replays.

    The query takes ownership of all its output ``tables`` under ``name`` and stores its checkpoint
    inside the first. It fails to start if a table was written by another job, or has commits but
    the checkpoint is missing, because it then cannot tell which data has already been written.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = f"{tables[0].path}/_progress"
    commits = [commit for table in tables for commit in table.check_owner(name)]
    if commits and not list_folder(spark, checkpoint_dir):
        raise FileExistsError(
            f"{name} has stored rows, but its progress in {checkpoint_dir} is gone"
        )
    for table in tables:
        table.claim(name)
    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, f"batch-{batch_id}"))
        .trigger(**trigger)
    )
    settings = {
        key: spark.conf.get(key, default)
        for key, default in _STATE_STORE_SETTINGS.items()
    }
    if source.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(source.state_partitions)
    with _temporary_settings(spark, settings):
        return writer.start()


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for several writes. Partitions lost with an executor are recomputed."""
    batch.persist().count()
    try:
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so it keeps them."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
