"""File helpers that work on any file system Spark can access."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3"}

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def save_parquet(rows: DataFrame, folder: str, split_by: str | None = None) -> None:
    """Write Parquet to a new folder, optionally partitioned by the boolean column ``split_by``.

    Callers track completion themselves, so Hadoop's ``_SUCCESS`` marker is not written.
    """
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    if split_by is None:
        writer.parquet(folder)
        return
    conf = rows.sparkSession.conf
    previous_max_writers = conf.get(_MAX_FILE_WRITERS_KEY)
    # A task falls back to sorting once it has this many files open. A boolean column has at most
    # three partitions (true, false and null), so the sort is avoided.
    conf.set(_MAX_FILE_WRITERS_KEY, 4)
    try:
        writer.partitionBy(split_by).parquet(folder)
    finally:
        conf.set(_MAX_FILE_WRITERS_KEY, previous_max_writers)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. It has no content, so readers never see a partial write."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Resolve a location as Spark does and return it as an Arrow-compatible URI."""
    file_system, path = resolve_hadoop_path(spark, location)
    scheme, rest = file_system.makeQualified(path).toUri().toASCIIString().split(":", 1)
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
