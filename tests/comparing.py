"""Helpers for comparing a DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from almoner.schemas import TABLES
from almoner.sources.store import StoredTable

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in TABLES:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS FROM '{files}'")
    return connection


def run_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the input tables and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset, rounding floats to nine decimal places."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_rows(actual: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual_counts = to_multiset(actual.collect())
    expected_counts = to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        actual_schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in actual.dtypes
        ]
        assert (
            actual_schema == expected_schema
        ), f"columns are {actual_schema}, expected {expected_schema}"
        assert_rows(actual, expected.fetchall())


def read_output_table(spark: SparkSession, out_dir: str, table_name: str) -> DataFrame:
    """Read an output table written by a job."""
    return StoredTable(spark, f"{out_dir}/{table_name}").read()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string, before or after execution."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[dict[str | None, list[str]]]:
    """Capture the physical plan of each Parquet or CSV write, keyed by Spark job description."""
    plans = defaultdict(list)

    def with_plan_capture(write_method: Callable) -> Callable:
        def record_and_write(writer: DataFrameWriter, *args: object) -> None:
            job_description = writer._spark.sparkContext.getLocalProperty(
                "spark.job.description"
            )
            plans[job_description].append(get_physical_plan(writer._df))
            write_method(writer, *args)

        return record_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter,
                method_name,
                with_plan_capture(getattr(DataFrameWriter, method_name)),
            )
        yield plans
