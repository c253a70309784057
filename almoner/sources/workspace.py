"""Access to the input and output tables of a job that writes output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from almoner.session import run_concurrently
from almoner.sources.files import list_folder
from almoner.sources.scratch import new_scratch_path
from almoner.sources.store import StoredTable
from almoner.sources.tables import read_table


class Workspace:
    """Immutable input tables in ``data_dir`` and output tables in ``out_dir``.

    Without an ``out_dir``, the job is a dry run that writes to a new scratch folder.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir or new_scratch_path(spark, "output")
        self._sources: dict[str, DataFrame] = {}
        self._tables: dict[str, StoredTable] = {}

    def source(self, name: str) -> DataFrame:
        """Return an input table, loading it on first use."""
        if name not in self._sources:
            self._sources[name] = read_table(self.spark, self.data_dir, name)
        return self._sources[name]

    def optional(self, name: str) -> DataFrame | None:
        """Return an input table, or None if it is not in the input folder."""
        is_present = f"{name}.parquet" in list_folder(self.spark, self.data_dir)
        return self.source(name) if is_present else None

    def check(self, *names: str) -> None:
        """Validate input tables concurrently, to fail fast before any processing starts."""
        run_concurrently(self.spark, (partial(self.source, name) for name in names))

    def table(self, name: str) -> StoredTable:
        """Return a handle to an output table, which may not exist yet."""
        return self._tables.setdefault(
            name, StoredTable(self.spark, f"{self.out_dir}/{name}")
        )

    def current(self, name: str) -> DataFrame:
        """Read the latest output for a CRM table, falling back to the input table if there is none."""
        output_table = self.table(name)
        return output_table.read() if output_table.exists() else self.source(name)

    def replace(self, **tables: DataFrame) -> None:
        """Replace several output tables concurrently."""
        writes = (partial(self.table(name).replace, df) for name, df in tables.items())
        run_concurrently(self.spark, writes)
