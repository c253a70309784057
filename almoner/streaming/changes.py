"""Streaming aggregation of the CRM's change log."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from almoner.functions.dates import is_after_epoch
from almoner.rules import DEFAULT_RULES, Rules
from almoner.sources.store import StoredTable
from almoner.streaming.keyed import KeyedTable
from almoner.streaming.runner import Inbox, start_query


def contact_changes(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`stream_contact_changes`."""
    table = StoredTable(spark, f"{out_dir}/contact_changes")
    return KeyedTable(table, key=["contact_id"], version=["change_count"])


def stream_contact_changes(
    spark: SparkSession, inbox: Inbox, out_dir: str, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Upsert each contact's change count, first change and latest change.

    Late-arriving rows are counted but never overwrite a newer change.
    """
    is_contact_change = col("entity_table") == rules.contacts.entity_table
    latest_change = F.max(struct("modified_date", "id", "modified_id"))
    summary_df = (
        inbox.read(spark, "crm_log")
        .filter(is_contact_change & is_after_epoch("modified_date"))
        .groupBy(col("entity_id").alias("contact_id"))
        .agg(
            count("*").alias("change_count"),
            F.min("modified_date").alias("first_date"),
            latest_change["modified_date"].alias("last_date"),
            latest_change["id"].alias("last_log_id"),
            latest_change["modified_id"].alias("last_editor_id"),
        )
    )
    sink = contact_changes(spark, out_dir)
    return start_query(
        "stream_contact_changes",
        summary_df,
        sink.upsert,
        inbox,
        sink.table,
        output_mode="update",
    )
