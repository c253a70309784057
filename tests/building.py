"""Builders for test input tables. All names, accounts and texts in the tests are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from almoner.schemas import OPTIONAL_TABLES, TABLES

UNKNOWN_DATE = date(1970, 1, 1)


def write_table(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write one input table to a Parquet file. Columns missing from a row default to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(folder: Path, **rows: Sequence[Mapping]) -> str:
    """Write all input tables. Unspecified tables are written empty, or skipped if optional."""
    for table_name in TABLES.keys() - (OPTIONAL_TABLES.keys() - rows.keys()):
        write_table(
            folder / f"{table_name}.parquet", table_name, rows.pop(table_name, [])
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)


def relation(number: int | str | None, **columns: object) -> dict:
    """Build a legacy contact row whose text columns default to empty strings."""
    texts = {
        field.name: ""
        for field in TABLES["relations"]
        if field.name not in ("bdat", "mutd")
    }
    dates = {"bdat": date(2001, 1, 1), "mutd": date(2010, 1, 1)}
    return texts | dates | {"relatienr": _format_key(number)} | columns


def make_attribute(
    number: int | str, kind: str, value: str | None, **columns: object
) -> dict:
    """Build a contact-specific attribute row with sequence number 1."""
    row = {"relatienr": _format_key(number), "sleutelcd": kind, "sleutelwrd": value}
    return (
        row
        | {"informatie": "", "codebalk": "", "volgnummer": 1, "generiek": 0}
        | columns
    )


def make_phone(
    number: int, display_number: str, phone_type: str, **columns: object
) -> dict:
    """Build a phone attribute row."""
    return make_attribute(
        number, "TN", f"{'0':12}{display_number}", codebalk=phone_type, **columns
    )


def make_posting(number: int | str | None = 135, **columns: object) -> dict:
    """Build a posting row, by default a 10-euro donation received through the bank."""
    row = {
        "dagboek": "POSTBK",
        "boekdatum": date(2016, 5, 1),
        "rekening": "8100",
        "deb_cred": "C",
    }
    return (
        row
        | {"currency": "EUR", "bedrag": Decimal(10), "relatienr": _format_key(number)}
        | columns
    )


def make_direct_debit(number: int, posting_date: date, **columns: object) -> dict:
    """Build a posting row for a collected direct debit."""
    return make_posting(
        number, boekdatum=posting_date, betaalwyze="P", bankcode="G01010", **columns
    )


def make_agreement(number: int | str, **columns: object) -> dict:
    """Build an agreement row, by default an active monthly direct debit of 10 euros."""
    row = {
        "relatienr": _format_key(number),
        "p01n": "8100",
        "p04": date(2017, 1, 5),
        "p07": 1,
    }
    return row | {"p08": Decimal(10), "vervalper": "1801", "verwijderd": 0} | columns


def mutation(
    mutation_id: int,
    description: str | None,
    lines: Sequence[tuple] = (("10.00", "8100"),),
    **columns: object,
) -> dict:
    """Build a bank mutation row for an incoming payment with ``(amount, account)`` line items."""
    entries = [
        {"bedraginvoer": amount, "tegenrekeningcode": code} for amount, code in lines
    ]
    row = {
        "mutation_id": mutation_id,
        "soort": "GeldOntvangen",
        "datum": "2018-03-25T02:30:00",
    }
    return (
        row
        | {"omschrijving": description, "mutatieregels": {"cmutatielistregel": entries}}
        | columns
    )


def crm_contact(contact_id: int, name: str | None = None, **columns: object) -> dict:
    """Build a CRM contact row for an individual."""
    return {
        "id": contact_id,
        "contact_type": "Individual",
        "display_name": name,
    } | columns


def make_recodes(**mappings: Mapping[str, str]) -> list[dict]:
    """Build rows for the recodes table from named old-to-new value mappings."""
    return [
        {"map_name": map_name, "old_value": old_value, "new_value": new_value}
        for map_name, mapping in mappings.items()
        for old_value, new_value in mapping.items()
    ]


def make_archive(name: str, members: Mapping[str, bytes]) -> dict:
    """Build an archive table row containing a ZIP file of the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for member_name, content in members.items():
            archive.writestr(member_name, content)
    return {"archive_name": name, "zip_bytes": buffer.getvalue()}


def _format_key(number: int | str | None) -> str | None:
    return f"{number:07d}" if isinstance(number, int) else number
