"""Schema-validated input tables, read from Parquet files or folders named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from almoner.schemas import TABLES


class SchemaMismatch(ValueError):
    """Raised when an input table or declared column is missing, or a column has the wrong type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, validate its schema and drop any undeclared columns.

    The file schema is validated instead of applying the declared one, because Spark would read a
    missing column as all null.
    """
    try:
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        raise SchemaMismatch(f"table {name} cannot be read: {error}") from error
    actual_types = {
        field.name.lower(): field.dataType.simpleString().lower() for field in df.schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
        for field in TABLES[name]
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatch(f"table {name}: {'; '.join(mismatches)}")
    declared_columns = TABLES[name].fieldNames()
    return df if df.columns == declared_columns else df.select(declared_columns)
