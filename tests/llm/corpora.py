"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  spaces   around \n\n and\tbetween  ",
    "It's we'll THEY'RE 'tis ''s 12345 3.14, a.b,c;d:e!f?g",
    "ΣΟΦΟΣ İstanbul STRAẞE é ́x 한국어 日本語。 🙂👍🏽",
    "no break  next\x85 line  em　\nwide\x1c \x1f\x00nul",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w> \n<|endoftext|>\n",
    "### $$$ | <b>&&</b> %%% ***",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "variant",
    "row",
    "data",
    "size",
    "kept",
    "ids",
    "fingerprint",
    "part",
    "list",
]


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to expose name conflicts."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    df = spark.createDataFrame(arrow_table).coalesce(3)
    return df.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id bigint, text string")


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows covering the edge-case texts, a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[5],
        (first_id + 3, "another text"),
        (None, "no id"),
        (None, None),
    ]


def prose(chance: random.Random, n_words: int) -> str:
    """Generate sentences totalling ``n_words`` words made of random syllables."""
    syllables = "ba be bi ko ku la le mi mo na ne ré sa so ta ti vu zü".split()
    words = [
        "".join(chance.choices(syllables, k=chance.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )
    return "".join(sentence + chance.choice("  \n") for sentence in sentences).rstrip()


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    sample = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*sample.to_pydict().values()))


def query_documents(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the sample documents and return its rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).fetchall()
