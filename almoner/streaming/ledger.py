"""Streaming export of contributions from incoming ledger files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from almoner.operators.ledger import to_contributions
from almoner.rules import DEFAULT_RULES, Rules
from almoner.schemas import CONTRIBUTION_COLUMN_MAPPING
from almoner.session import run_concurrently
from almoner.sources.delimited import without_commas
from almoner.sources.export import contribution_export
from almoner.sources.workspace import Workspace
from almoner.streaming.runner import Inbox, start_query

JOURNAL_COLUMNS = ("document", "doc_regel", *CONTRIBUTION_COLUMN_MAPPING.values())


def stream_contribution_export(
    spark: SparkSession,
    inbox: Inbox,
    data_dir: str,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append the donations in arriving ledger files to ``contribution_export``, once each.

    Every batch gets a folder of CSV files and a recorded row count. ``exported_contributions``
    keeps the main columns as a typed table, to look up what has been handed over. A batch that is
    repeated after a stop is not written again, as the CRM may have taken its files already.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    recodes_df = workspace.source("recodes")
    export_table = contribution_export(workspace, rules.ledger)
    audit_table = workspace.table("exported_contributions")

    def export_batch(postings_df: DataFrame, label: str) -> None:
        contributions_df = to_contributions(postings_df, recodes_df, rules.ledger)
        audit_df = without_commas(contributions_df.select(*JOURNAL_COLUMNS))
        appends = [
            partial(table.append, df, label)
            for table, df in ((export_table, contributions_df), (audit_table, audit_df))
            if label not in table.labels()
        ]
        run_concurrently(spark, appends)

    stream_df = inbox.read(spark, "postings")
    return start_query(
        "stream_contribution_export",
        stream_df,
        export_batch,
        inbox,
        audit_table,
        export_table,
    )
