"""Streaming ingestion of note archives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from almoner.operators.notes import (
    VERSION_ORDER,
    decode_note_corpus,
    latest_note_texts,
    split_note_corpus,
)
from almoner.rules import DEFAULT_RULES, Rules
from almoner.session import run_concurrently
from almoner.sources.archives import scan_zip_members
from almoner.sources.store import StoredTable
from almoner.streaming.keyed import KeyedTable
from almoner.streaming.runner import Inbox, held, start_query


def get_latest_notes_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`stream_note_archives`."""
    table = StoredTable(spark, f"{out_dir}/latest_note_texts")
    return KeyedTable(table, key=["file_no"], version=VERSION_ORDER)


def stream_note_archives(
    spark: SparkSession, inbox: Inbox, out_dir: str, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Upsert each note's text from its latest delivery, even if archives arrive out of order.

    Unreadable archives are appended to ``note_deliveries_quarantine``.
    """
    notes_table = get_latest_notes_table(spark, out_dir)
    quarantine_table = StoredTable(spark, f"{out_dir}/note_deliveries_quarantine")

    def load_batch(archives_df: DataFrame, label: str) -> None:
        with held(
            decode_note_corpus(scan_zip_members(archives_df), rules.notes)
        ) as corpus_df:
            texts_df, unreadable_df = split_note_corpus(corpus_df)
            latest_df = latest_note_texts(texts_df).select("file_no", *VERSION_ORDER)
            writes = [
                partial(notes_table.upsert, latest_df, label),
                partial(quarantine_table.append, unreadable_df, label),
            ]
            run_concurrently(spark, writes)

    stream_df = inbox.read(spark, "note_archives")
    return start_query(
        "stream_note_archives",
        stream_df,
        load_batch,
        inbox,
        notes_table.table,
        quarantine_table,
    )
