"""Tests for the contribution export and direct debits, using hand-computed expected results."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest

from almoner.plans import giving
from almoner.rules import override_rules
from almoner.schemas import CONTRIBUTIONS
from almoner.sources.store import StoredTable
from tests.building import (
    make_posting,
)
from tests.comparing import assert_rows, get_physical_plan

CSV_HEADER = ",".join(CONTRIBUTIONS.fieldNames())
TWO_ROWS_PER_FILE_RULES = override_rules({"ledger": {"rows_per_export_file": 2}})


def list_export_files(spark, out_dir: str) -> list[Path]:
    folders = StoredTable(spark, f"{out_dir}/contribution_export").folders()
    return sorted(path for folder in folders for path in Path(folder).glob("*.csv"))


def test_reports_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(giving.donor_retention_cohorts(spark, sample_dir))
    assert "EqualTo(deb_cred,C)" in plan
    assert "omschrijv" not in plan


def test_gift_offset_is_configurable(spark, tables):
    gift_dates = [date(2016, 5, day) for day in (1, 1, 9, 20)]
    data_dir = tables(
        postings=[make_posting(boekdatum=day) for day in gift_dates]
        + [make_posting(136)] * 2
    )
    third_gift_df = giving.second_gift_per_donor(spark, data_dir, offset=2)
    assert_rows(third_gift_df, [(135, gift_dates[0], gift_dates[2], 10, "8100", 8)])
