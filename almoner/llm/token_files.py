"""Store a corpus as binary token id files, compressed in patched frame-of-reference (PFOR) blocks.

The output folder contains the data files under ``ids`` and a Parquet table ``manifest``. The
manifest is written last and lists each file with its ``start`` token offset in the corpus; unlisted
files are ignored. Executors read and write the files directly, on any file system Arrow supports.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from almoner.functions.columns import alias_columns
from almoner.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key, text_or_empty
from almoner.llm.frames import freeing_shuffles, with_exclusive_prefix_sum
from almoner.llm.kernels import token_file, tokens
from almoner.llm.kernels.arrays import Batches
from almoner.llm.vocabulary import broadcast_vocabulary
from almoner.relational.joins import get_shuffle_partitions
from almoner.sources.files import to_arrow_uri, list_folder, save_parquet
from almoner.sources.scratch import materialize


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int = 0,
    percentile: float = 90,
) -> None:
    """Tokenize ``docs(doc_id, text)`` into a new folder in id order, appending ``end_id`` to each text.

    Each block uses the bit width needed for the given ``percentile`` of its offsets.

    Null and empty texts produce only ``end_id``, and a text is never split across files. Every row
    is written, including duplicates. Rows that share an id are ordered by text hash, and null ids
    sort last. Other columns are ignored; empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if not 0 <= percentile <= 100:
        raise ValueError(f"percentile must lie between 0 and 100, got {percentile}")
    if list_folder(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds token files already")
    encode = tokens.make_encoder(
        broadcast_vocabulary(spark, tokenizer_path), tokens.library_encoder
    )
    write = token_file.make_token_file_writer(
        to_arrow_uri(spark, f"{folder}/ids"), end_id, percentile
    )

    doc_columns = alias_columns(
        doc_id=col("doc_id").cast("bigint"), text=text_or_empty()
    )
    sorted_docs = (
        docs.select(*document_key(), *doc_columns, spark_partition_id().alias("slice"))
        .repartitionByRange(*DOCUMENT_KEY_COLUMNS, "slice")
        .sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
        .select(spark_partition_id().alias("part"), "doc_id", "text")
    )
    files = sorted_docs.mapInArrow(
        lambda batches: write(encode(batches)),
        "file string, part bigint, number bigint, n_tokens bigint, n_documents bigint",
    )
    with freeing_shuffles(spark):
        files = materialize(files, "token-files").withColumn("corpus", lit(0))
    manifest = with_exclusive_prefix_sum(
        files,
        files.n_tokens,
        within="corpus",
        section=files.part,
        order=["number"],
        into="start",
    )
    save_parquet(
        manifest.select("file", "start", "n_tokens", "n_documents"),
        f"{folder}/manifest",
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids`` and ``start`` token offset in the corpus."""
    read = token_file.make_token_file_reader(to_arrow_uri(spark, f"{folder}/ids"))
    return _read_manifest(spark, folder).mapInArrow(
        read, "doc_id bigint, start bigint, ids array<int>"
    )


def checksum_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_token_files`, but return ``n_tokens`` and ``ids_crc32`` instead of ``ids``.

    The checksum is computed over the ids encoded as little-endian 32-bit integers.
    """
    read = token_file.make_token_file_reader(to_arrow_uri(spark, f"{folder}/ids"))

    def compute_checksums(batches: Batches) -> Batches:
        for batch in read(batches):
            ids = [entry.values.to_numpy().astype("<u4") for entry in batch["ids"]]
            stats = {
                "n_tokens": list(map(len, ids)),
                "ids_crc32": list(map(zlib.crc32, ids)),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "start": batch["start"], **stats}
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return _read_manifest(spark, folder).mapInArrow(compute_checksums, schema)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.select("file", "start").repartition(get_shuffle_partitions(spark))
