"""Run each operator on its full table with production settings, reporting per document or query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, lower, lpad, sha2, size

from almoner.functions.columns import alias_columns
from almoner.llm import (
    bpe,
    chat,
    mixing,
    neighbours,
    quality,
    simhash,
    substrings,
    token_files,
    toxicity,
)
from almoner.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    read_corpus_table,
    resolve_tokenizer_path,
)
from almoner.sources.scratch import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 100
NUM_FOLDS = 5


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, resolve_tokenizer_path(WORD_VOCABULARY)).select(
        "doc_id",
        *alias_columns(
            n_tokens=size("ids").cast("bigint"),
            ids_sha256=sha2(concat_ws(" ", col("ids").cast("array<string>")), 256),
            decoded_sha256=sha2("text", 256),
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mixture the size of the corpus."""
    mix = mixing.mix_sources(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    doc_totals = mix.schedule.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        *alias_columns(taken=F.sum("n_words"), first_slot=F.min("slot"))
    )
    report = mix.documents.join(doc_totals, DOCUMENT_KEY_COLUMNS, "left").fillna(
        {"taken": 0}
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by 100-byte substring deduplication, and a digest of the rest."""
    deduplicated = substrings.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed=col("n_bytes") - length("kept"),
            n_spans=size("spans").cast("bigint"),
            kept_sha256=sha2("kept", 256),
        ),
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files to a scratch directory, then read them back and checksum them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(BYTE_VOCABULARY)
    )
    return token_files.checksum_token_files(spark, output_dir)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation formatted as ChatML, with the repairs applied to it."""
    return chat.format_chats(read_corpus_table(spark, data_dir, "conversations"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text counts, filter flags and probability of being good."""
    scored_docs = quality.assess_quality(
        read_corpus_table(spark, data_dir, "documents")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained with a fifth of the labels held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity(docs, labels.filter(~_is_held_out()))
    predicted = (col("score") >= 0.5).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        *alias_columns(held_out=_is_held_out(), score="score", predicted=predicted),
        "worst_word",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
