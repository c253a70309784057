"""Word patterns, document keys and helpers shared by all corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when, xxhash64

from almoner.functions.columns import alias_columns

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

DOCUMENT_KEY_COLUMNS = ["id", "variant"]
_NULL_ID_SENTINEL = (1 << 63) - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key(*extra_columns: str) -> list[Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS`` that identify and order documents.

    IDs may be null or duplicated. Documents with a null ID sort last. Rows that share an ID are
    distinguished by a hash of their text and ``extra_columns``; rows that also match on those are
    treated as the same document.
    """
    return alias_columns(
        id=coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL)),
        variant=xxhash64(text_or_empty(), *extra_columns),
    )


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_with_text(
    packed_df: DataFrame, is_changed: Column, new_text: Column
) -> DataFrame:
    """Unpack the :func:`pack_row` struct, updating ``text`` and ``n_chars`` in changed rows."""
    row_schema = packed_df.schema["row"].dataType
    edited_df = packed_df.select("row", when(is_changed, new_text).alias("new_text"))
    row = col("row").withField("text", coalesce("new_text", "row.text"))
    if "n_chars" in row_schema.names:
        new_length = length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(new_length, "row.n_chars"))
    return edited_df.select(row.alias("row")).select("row.*")
