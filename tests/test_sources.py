"""Tests for input validation, stored tables and file ingestion. Corrupt records are synthetic and intentional."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from almoner.plans import intake
from almoner.sources.scratch import materialize
from almoner.sources.store import StoredTable
from almoner.sources.tables import SchemaMismatch
from tests.building import make_posting
from tests.comparing import assert_rows, read_output_table


@pytest.fixture
def landed(tmp_path):
    def write_file(content: str) -> str:
        (tmp_path / "landed.txt").write_text(content, encoding="utf-8")
        return str(tmp_path / "landed.txt")

    return write_file


def test_write_modes(spark, out_dir):
    table = StoredTable(spark, out_dir).write(spark.range(2), "create")
    original_df = table.read()
    with pytest.raises(FileExistsError):
        table.write(spark.range(2), "create")
    assert (
        table.write(spark.range(3), "append").read().count() == table.row_count() == 5
    )
    assert (
        table.write(spark.range(0), "replace").read().count() == table.row_count() == 0
    )
    assert original_df.count() == 2


def test_repeated_append_replaces_earlier_attempt(spark, out_dir):
    table = (
        StoredTable(spark, out_dir)
        .append(spark.range(2), "a")
        .append(spark.range(5, 6), "b")
    )
    assert_rows(table.append(spark.range(7, 8), "a").read(), [(5,), (7,)])


def test_uncommitted_write_is_not_visible(spark, out_dir):
    def fail_before_commit(df, path):
        df.write.parquet(path)
        raise InterruptedError

    table = StoredTable(spark, out_dir).replace(spark.range(1))
    with pytest.raises(InterruptedError):
        StoredTable(spark, out_dir, fail_before_commit).replace(spark.range(9))
    assert table.read().count() == 1
    assert table.append(spark.range(2)).read().count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_partitioned_materialize_preserves_rows_and_session_config(spark):
    rows = [(1, True), (2, False), (3, None), (1, True)]
    conf = spark.conf
    original_max_writers = conf.get("spark.sql.maxConcurrentOutputFileWriters")
    partitioned_df = materialize(
        spark.createDataFrame(rows, "id int, flag boolean"), "test", "flag"
    )
    assert_rows(partitioned_df, rows)
    assert all("/flag=" in path for path in partitioned_df.inputFiles())
    assert conf.get("spark.sql.maxConcurrentOutputFileWriters") == original_max_writers


def test_snapshot_validates_all_schemas_before_writing(spark, tables, out_dir):
    data_dir = tables()
    pq.write_table(pa.table({"relatienr": [1]}), f"{data_dir}/postings.parquet")
    with pytest.raises(SchemaMismatch, match="dagboek is missing.*relatienr is bigint"):
        intake.load_legacy_snapshot(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


def test_snapshot_distinguishes_null_from_empty_and_supports_append(
    spark, tables, out_dir
):
    data_dir = tables(postings=[make_posting(key) for key in (135, "", " ", None)])
    for mode in ("create", "append"):
        intake.load_legacy_snapshot(spark, data_dir, out_dir, mode)
    assert_rows(
        read_output_table(spark, out_dir, "snapshot_postings").select(
            "relatienr", "key_number"
        ),
        [("0000135", 135), ("", None)] * 2,
    )
    assert_rows(
        read_output_table(spark, out_dir, "snapshot_postings_quarantine").select(
            "relatienr", "reason"
        ),
        [(" ", "empty_key"), (None, "null_key")] * 2,
    )


def test_ledger_extract_quarantines_rows_with_wrong_field_count(spark, landed, out_dir):
    path = landed("KAS" + "\tNULL" * 33 + "\na\tb\tc\n")
    assert_rows(
        intake.read_ledger_extract(spark, path, out_dir), [("KAS", *[None] * 33)]
    )
    assert_rows(
        read_output_table(spark, out_dir, "ledger_extract_quarantine"),
        [(f"file:{path}", "a\tb\tc", "wrong_field_count")],
    )


def test_json_feed_accepts_line_items_as_object_or_array(spark, landed, out_dir):
    path = landed("""\
{"mutation_id":1,"soort":" é ","mutatieregels":{"cmutatielistregel":{"bedraginvoer":""}}}
{"mutation_id":2,"mutatieregels":{"cmutatielistregel":[{"bedraginvoer":"1"},null,{}]}}
{"mutation_id":3,"mutatieregels":{"cmutatielistregel":[]}}
{"mutation_id":3,"mutatieregels":{"cmutatielistregel":[]}}

{"mutation_id":4,"mutatieregels":{"cmutatielistregel":"many"}}
{"mutation_id":5,"soort":"Geld
{"soort":"no id"}
""")
    lines_df = intake.read_bank_feed_json(spark, path, out_dir)
    assert_rows(
        lines_df.select("mutation_id", "line_no", "soort", "bedraginvoer"),
        [(1, 1, " é ", ""), (2, 1, None, "1")]
        + [(*key, None, None) for key in [(2, 2), (2, 3), (3, 0)]],
    )
    assert_rows(
        read_output_table(spark, out_dir, "bank_feed_json_quarantine").select("reason"),
        zip(["malformed_record", "malformed_record", "missing_mutation_id"]),
    )


def test_malformed_xml_record_does_not_affect_other_records(spark, landed, out_dir):
    path = landed("""<?xml version="1.0" encoding="UTF-8"?>
<mutations>
  <mutation><mutation_id>1</mutation_id><soort>cut off
  <mutation kind="bank">
    <mutation_id>2</mutation_id><omschrijving> é &amp; &lt;b&gt; </omschrijving>
    <mutatieregels>
      <cmutatielistregel><bedraginvoer> 1.5 </bedraginvoer></cmutatielistregel>
      <cmutatielistregel><bedraginvoer>x</bedraginvoer></cmutatielistregel>
    </mutatieregels>
  </mutation>
  <mutation><mutation_id>three</mutation_id></mutation>
  <mutation><mutation_id>4</mutation_id><omschrijving/></mutation>
</mutations>
""")
    assert_rows(
        intake.read_bank_feed_xml(spark, path, out_dir).drop("soort", "datum"),
        [(2, "é & <b>", 2, Decimal("1.5")), (4, None, 0, None)],
    )
    assert read_output_table(spark, out_dir, "bank_feed_xml_quarantine").count() == 2


def test_xml_records_with_invalid_opening_tag_are_quarantined(spark, landed, out_dir):
    path = landed("""<mutations><status>ok</status>
  <mutation><mutation_id>1</mutation_id></mutation>
  <mutat#on><mutation_id>2</mutation_id></mutation>
  ion><soort>x</soort></mutation>
  <m:mutation><m:mutation_id>4</m:mutation_id></m:mutation>
  <m:mutation><mutation_id>5</mutation_id></m:mutation>
  <mutation><mutation_id>6</mutation_id></mutation>
</mutations>""")
    assert_rows(
        intake.read_bank_feed_xml(spark, path, out_dir).select("mutation_id"),
        [(1,), (6,)],
    )
    quarantine_df = read_output_table(spark, out_dir, "bank_feed_xml_quarantine")
    assert_rows(quarantine_df.select("reason"), [("malformed_record",)] * 4)
