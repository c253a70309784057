"""Ingestion jobs for legacy data: validated table snapshots and landed text files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from almoner.functions.columns import alias_columns
from almoner.functions.numbers import key_number
from almoner.operators.bank_feed import (
    deduplicate_mutations,
    flatten_mutations,
    summarize_mutations,
)
from almoner.operators.contacts import invalid_key_reason
from almoner.relational.rewrite import union_by_name
from almoner.schemas import POSTINGS
from almoner.session import run_concurrently
from almoner.sources.delimited import scan_tsv_extract
from almoner.sources.feed_files import scan_json_feed, scan_xml_feed
from almoner.sources.screening import Screened, split_by_reason
from almoner.sources.workspace import Workspace

# Maps each legacy table to its key column.
LEGACY_KEYS = {
    "relations": "relatienr",
    "relation_attributes": "relatienr",
    "note_headers": "bestnummer",
    "agreements": "relatienr",
    "postings": "relatienr",
}


def load_legacy_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: str = "replace",
) -> DataFrame:
    """Snapshot the legacy tables with numeric keys, quarantining rows with an invalid key.

    Validates all schemas, then writes ``snapshot_<table>`` and ``snapshot_<table>_quarantine`` in
    create, replace or append mode. Returns stored row and distinct key counts per table and status.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    workspace.check(*LEGACY_KEYS)
    write_tasks = []
    for name in LEGACY_KEYS:
        validated = _validate_keys(name, workspace.source(name))
        write_tasks += [
            partial(
                workspace.table(f"snapshot_{name}").write, validated.accepted, mode
            ),
            partial(
                workspace.table(f"snapshot_{name}_quarantine").write,
                validated.rejected,
                mode,
            ),
        ]
    run_concurrently(spark, write_tasks)

    status_dfs = []
    for name in LEGACY_KEYS:
        loaded = (
            workspace.table(f"snapshot_{name}")
            .read()
            .withColumn("status", lit("loaded"))
        )
        quarantined = (
            workspace.table(f"snapshot_{name}_quarantine")
            .read()
            .select(alias_columns(status="reason"))
        )
        combined = union_by_name(loaded.select("status", "key_number"), quarantined)
        status_dfs.append(combined.withColumn("table_name", lit(name)))
    return (
        union_by_name(*status_dfs)
        .groupBy("table_name", "status")
        .agg(
            *alias_columns(row_count=count("*"), key_count=count_distinct("key_number"))
        )
    )


def read_ledger_extract(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Read a tab-separated database extract of the ledger as typed postings.

    Lines that do not match the schema are written to ``ledger_extract_quarantine``.
    """
    extract = scan_tsv_extract(spark, folder, POSTINGS)
    Workspace(spark, folder, out_dir).replace(
        ledger_extract_quarantine=extract.rejected
    )
    return extract.accepted


def read_bank_feed_json(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Read the JSON bank feed, deduplicate its mutations and flatten them to one row per line.

    Malformed records are written to ``bank_feed_json_quarantine``.
    """
    feed = scan_json_feed(spark, folder)
    Workspace(spark, folder, out_dir).replace(bank_feed_json_quarantine=feed.rejected)
    return flatten_mutations(deduplicate_mutations(feed.accepted))


def read_bank_feed_xml(
    spark: SparkSession, folder: str, out_dir: str | None = None, tag: str = "mutation"
) -> DataFrame:
    """Read XML responses of the bookkeeping service as one row per mutation, with its line total.

    Malformed records are written to ``bank_feed_xml_quarantine``.
    """
    feed = scan_xml_feed(spark, folder, tag)
    Workspace(spark, folder, out_dir).replace(bank_feed_xml_quarantine=feed.rejected)
    return summarize_mutations(feed.accepted)


def _validate_keys(name: str, rows: DataFrame) -> Screened:
    """Split a legacy table into accepted and rejected rows by key validity.

    An empty key is valid for postings, where it means the posting has no contact.
    """
    key_col = LEGACY_KEYS[name]
    reason = invalid_key_reason(key_col)
    if name == "postings":
        reason = when(~col(key_col).eqNullSafe(""), reason)
    flagged = rows.withColumns({"key_number": key_number(key_col), "reason": reason})
    return split_by_reason(flagged, [*rows.columns, "key_number"], rows.columns)
