"""Tests for streaming jobs that are restarted and forced to replay their last micro-batch."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from almoner.plans.banking import import_bank_transactions, process_bank_feed
from almoner.sources.store import StoredTable
from almoner.streaming import changes, ledger, notes
from almoner.streaming.keyed import KeyedTable
from almoner.streaming.runner import Inbox
from tests.building import (
    make_archive,
    crm_contact,
    mutation,
    make_posting,
    write_table,
)
from tests.comparing import assert_rows, read_output_table

MUTATION_WITH_REFERENCE = mutation(
    1, "gift 1810000000001350", [("5", "8100"), ("2", "4000")]
)
LATE_MUTATION = mutation(
    2, "gift 1810000000009990", [("7", "8100")], soort="GeldUitgegeven"
)
UNDATED_MUTATION = mutation(3, None, datum="")
MUTATION_BATCHES = [MUTATION_WITH_REFERENCE, MUTATION_WITH_REFERENCE], [
    LATE_MUTATION,
    MUTATION_WITH_REFERENCE,
    UNDATED_MUTATION,
]


@pytest.fixture
def follow(spark, tmp_path, out_dir):
    """Return a helper that runs a job on one batch, deletes its checkpoint commits, and restarts it with a second."""

    def run_with_replay(
        job, table_name: str, first_batch: list, second_batch: list
    ) -> None:
        source = Inbox(str(tmp_path / "inbox"), files_per_batch=1)
        write_table(Path(source.folder, "1.parquet"), table_name, first_batch)
        job(spark, source, out_dir=out_dir).awaitTermination()
        for commit_file in Path(out_dir).glob("*/_progress/commits/*"):
            commit_file.unlink()
        write_table(Path(source.folder, "2.parquet"), table_name, second_batch)
        job(spark, source, out_dir=out_dir).awaitTermination()

    return run_with_replay


def count_rows_on_disk(out_dir: str, table_name: str) -> int:
    """Count the rows in a table's data files, including those from uncommitted writes."""
    files = list(Path(out_dir, table_name).glob("0*/part-*"))
    csv_row_counts = (
        len(path.read_text().splitlines()) - 1
        for path in files
        if path.suffix == ".csv"
    )
    return sum(csv_row_counts) + sum(
        len(pq.read_table(path)) for path in files if path.suffix == ".parquet"
    )


def test_replayed_batch_is_exported_exactly_once(spark, follow, tables, out_dir):
    job = partial(ledger.stream_contribution_export, data_dir=tables())
    gift = make_posting(omschrijv="NULL")
    follow(job, "postings", [gift, gift], [gift, make_posting(dagboek="MEMO")])
    export_table = StoredTable(spark, f"{out_dir}/contribution_export")
    assert [commit.row_count for commit in export_table.commits()] == [2, 1]
    assert len(list(Path(export_table.path).glob("*/*.csv"))) == 2
    assert_rows(
        read_output_table(spark, out_dir, "exported_contributions").select("note"),
        [("NULL",)] * 3,
    )


def test_late_change_is_counted_but_does_not_overwrite_latest(spark, follow, out_dir):
    def make_change(log_id, day, editor_id, entity_table="crm_contact"):
        row = {
            "id": log_id,
            "entity_table": entity_table,
            "entity_id": 135,
            "modified_id": editor_id,
        }
        return row | {"modified_date": day and date(2018, 1, day)}

    late_batch = [
        make_change(1, 9, 72),
        make_change(7, 2, 73),
        make_change(8, None, 1),
        make_change(9, 20, 1, "crm_note"),
    ]
    follow(
        changes.stream_contact_changes, "crm_log", [make_change(5, 9, None)], late_batch
    )
    summary_df = changes.contact_changes(spark, out_dir).read()
    assert_rows(summary_df, [(135, 3, date(2018, 1, 2), date(2018, 1, 9), 5, None)])


def test_latest_archive_takes_precedence_regardless_of_arrival_order(
    spark, follow, out_dir
):
    # Synthetic archive, intentionally truncated.
    truncated_archive = {"archive_name": "c", "zip_bytes": b"P"}
    late_batch = [
        make_archive("a", {"NT1.VNB": b"old", "NT2.VNB": b""}),
        truncated_archive,
    ]
    follow(
        notes.stream_note_archives,
        "note_archives",
        [make_archive("b", {"NT01.VNB": b"new"})],
        late_batch,
    )
    assert_rows(
        notes.get_latest_notes_table(spark, out_dir).read(),
        [(1, "b", "new"), (2, "a", "")],
    )
    assert_rows(
        read_output_table(spark, out_dir, "note_deliveries_quarantine"),
        [("c", "unreadable_archive")],
    )


def test_keyed_table_compacts_parts_on_upsert(spark, out_dir):
    keyed_table = KeyedTable(
        StoredTable(spark, out_dir), key=["id"], version=["version"], max_parts=2
    )
    for version in (2, 1, 3, 3):
        keyed_table.upsert(
            spark.range(version, 4).selectExpr("id", f"{version} AS version")
        )
    assert len(keyed_table.table.commits()) == 2
    assert_rows(keyed_table.read(), [(1, 1), (2, 2), (3, 3)])
