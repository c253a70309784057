"""End-to-end tests for the migration, run through the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from almoner.cli import main
from almoner.plans import crm_sql
from almoner.rules import DEFAULT_RULES, override_rules
from tests.building import make_posting, write_table
from tests.comparing import read_output_table


def substitute_loaded_contacts(query: str) -> str:
    """Rewrite the query to read the newly loaded contacts instead of `crm_contacts`."""
    loaded_cte = f"loaded_contacts AS ({crm_sql.MIGRATED_CONTACTS_SQL})"
    return (
        f"WITH {loaded_cte} FROM ({query.replace('crm_contacts', 'loaded_contacts')})"
    )


@pytest.mark.parametrize("step", [[], ["--step", "nine"]])
def test_rejects_missing_or_unknown_step(capsys, out_dir, step):
    with pytest.raises(SystemExit, match="2"):
        main(["migrate", "--input", "in", "--output", out_dir, *step])
    assert "--step" in capsys.readouterr().err


def test_validates_schemas_before_writing(spark, tables, out_dir, capsys):
    data_dir = tables()
    pq.write_table(pa.table({"id": ["1"]}), f"{data_dir}/crm_phones.parquet")
    with pytest.raises(SystemExit, match="1"):
        main(["migrate", "--input", data_dir, "--output", out_dir, "--step", "all"])
    assert "table crm_phones: id is string" in capsys.readouterr().err
    assert not Path(out_dir).exists()


def test_stream_command_exports_contributions(spark, tables, out_dir, tmp_path):
    write_table(tmp_path / "inbox" / "1.parquet", "postings", [make_posting()])
    path_args = [
        "--inbox",
        str(tmp_path / "inbox"),
        "--input",
        tables(),
        "--output",
        out_dir,
    ]
    main(["stream", "stream_contribution_export", *path_args])
    assert read_output_table(spark, out_dir, "exported_contributions").count() == 1


def test_overrides_preserve_other_defaults():
    rules = override_rules({"bank": {"automatic": {"min_score": 0.9}}})
    assert rules.bank.automatic.min_score == 0.9
    assert rules.bank.automatic.skipped_types == ("Household",)
    assert rules.ledger == DEFAULT_RULES.ledger


@pytest.mark.parametrize(
    "overrides",
    [
        {"banks": {}},
        {"contacts": {"lowest_id": "35"}},
        {"contacts": {"bank_slots": 10}},
    ],
)
def test_rejects_invalid_overrides(overrides):
    with pytest.raises(ValueError):
        override_rules(overrides)
