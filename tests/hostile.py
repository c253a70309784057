"""Fuzzed input tables. All values are synthetic, and many are deliberately corrupt."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from almoner.schemas import TABLES
from tests.building import UNKNOWN_DATE, mutation, write_tables

# Edge cases for parsing, trimming, escaping and arithmetic.
_EDGE_CASE_VALUES = {
    pa.string(): [
        *(
            "",
            " ",
            "NULL",
            "0",
            "-1",
            "+100",
            "100\n",
            " 100",
            "1e2",
            "１００",
            "0" * 19,
            "9" * 18,
        ),
        *("a,b", "a\tb", "a\\nb", "x\r\ny", '"', "\\", "#1", "//", "a;b;c", "é ", "😀"),
    ],
    pa.date32(): [
        UNKNOWN_DATE,
        date(1969, 12, 31),
        date(1900, 1, 1),
        date(2099, 12, 31),
    ],
    pa.int32(): [-1, 0, 1, 6, 2**31 - 1],
    pa.int64(): [-1, 0, 100, 2**62],
    pa.decimal128(18, 2): [
        Decimal("0.00"),
        Decimal("-0.01"),
        Decimal("9999999999999999.99"),
    ],
}

# Fuzzing exemptions: columns never corrupted, tables never given duplicates, and unmodified tables.
_PROTECTED_COLUMNS = {"id", "mutation_id", "entity_id", "entity_table", "account_id"}
_UNIQUE_KEY_TABLES = {"crm_contacts", "crm_log", "crm_phones", "bank_account_names"}
_UNCORRUPTED_TABLES = {"recodes", "note_archives", "editors"}

# Low-cardinality value pools that produce ties, key collisions and boundary cases.
_KEYS = ["0005000", "5000", "0005001", "0005002", "0005003", ""]
_IBANS = [
    "NL00TEST0000000001",
    "nl00test0000000001",
    "NL00TEST00000000012",
    "NL00TEST2",
    "",
]
_ACCOUNTS = ["8100", "8100", "8080"]
_DATES = [
    date(2016, 12, 31),
    date(2017, 1, 1),
    *(date(2017, 2, day) for day in (22, 23, 26, 27)),
]
_NAMES = [
    "A. Bergen",
    "a. bergen",
    "B. Bergen",
    "É. Bergen",
    "A.B.C.D. van Bergen",
    "Bergen",
    "",
]
_COLUMN_VALUES = {
    "relations": {
        "tit": ["Mw.", "stg. ", "", None],
        "na2": ["A.", "Anna", "--- ", " "],
        "hisn": ["", "de", None],
        "na1": ["Bos", "Bös", "Bos-Smit", "B", "-"],
        "voornaam": ["", "Anna", "GEENSYHHOOFDADRES ", None],
        "ad1": ["Laan", "laan", "", None],
        "huisnr": ["1a", "1-A", "1/", "", None],
        "pos": ["1 AB", "1 ab ", " ", None],
        "cod": [
            "SYM",
            "syh",
            "SYH",
            "SYMOPA",
            "SYHOPA",
            "XSY1",
            "TGNKORK05",
            "WAKORDKOR",
            None,
        ],
        "bdat": [UNKNOWN_DATE, *_DATES[:2], None],
        "mutd": [UNKNOWN_DATE, *_DATES[:2], None],
    },
    "relation_attributes": {
        "relatienr": [str(number) for number in range(5000, 5030)],
        "sleutelcd": ["TN", "EA", "IB", "ea "],
        "sleutelwrd": [
            *_IBANS,
            f"1{'':9}06-2",
            f"2{'':12}06,1",
            f'X{"":17}"B"',
            ",a,,b",
            " a",
        ],
        "informatie": [
            "",
            "/// ",
            "/anna",
            "mw./A.//Bos",
            "A./Bos",
            "MW. /Els// ",
            "H ;S",
            None,
        ],
        "codebalk": ["TEL", "MOB", "mob ", "fax", None],
        "volgnummer": [1, 1, 2, 5, 6, 7, None],
        "generiek": [0, 0, 0, 1],
    },
    "agreements": {
        "relatienr": _KEYS,
        "p01n": _ACCOUNTS,
        "p04": [UNKNOWN_DATE, *_DATES],
        "p07": [0, 1, 5, 12, 13],
        "p08": [Decimal(5), None],
        "vervalper": [
            "0912",
            "1001",
            "1002",
            "1702",
            "1712",
            "1801",
            "1812",
            "1901",
            "9912",
        ],
        "banknummer": _IBANS,
        "verwijderd": [0, 0, 0, 1],
    },
    "postings": {
        "relatienr": _KEYS,
        "dagboek": ["POSTBK"] * 4 + ["Inkoop ", "KAS"],
        "boekdatum": [UNKNOWN_DATE, *_DATES],
        "rekening": _ACCOUNTS,
        "deb_cred": ["C", "C", "D"],
        "bedrag": [Decimal(5), Decimal(10)],
        "omschrijv": ["TERUG", "terug T.B.V. x", "corrx"],
        "document": [f"d{number}" for number in range(150)],
        "doc_regel": ["1", None],
        "tot_deb": ["0", "5.0", "x"],
        "tot_cre": ["10", "15.00"],
        "banknummer": _IBANS[:2],
        "bankinfo": ["1810000000050000", "x 2810000000050000", "810000000050000"],
        "betaalwyze": ["P"],
        "bankcode": ["G01010", "G010109", "G0101"],
        "storno": ["J", ""],
    },
    "bank_account_names": {
        "iban": [*_IBANS, "NL00 TEST 2"],
        "name_id": [1, 2, 3, None],
    },
    "crm_contacts": {
        "contact_type": ["Individual", "Household", None],
        "display_name": _NAMES[:2]
        + [f"{a}.{b}.C.D. van Bergen" for a in "ABCDÉ" for b in "ABCDÉ"],
        "address_owner_id": [None, *range(5000, 5045)],
    },
}


def write_fuzzed_tables(source_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Copy the tables, adding colliding and duplicate rows and corrupting about 10% of values."""
    rng = random.Random(seed)
    tables = {}
    for table_name in TABLES:
        table = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
        rows = table.to_pylist() + _generate_colliding_rows(table_name, rng)
        if "mutation_id" in table.column_names:
            rows = list({row["mutation_id"]: row for row in rows}.values())
        if table_name not in _UNCORRUPTED_TABLES:
            rows = [_corrupt_fields(row, table.schema, rng) for row in rows]
        if table_name not in _UNCORRUPTED_TABLES | _UNIQUE_KEY_TABLES:
            rows += rng.sample(rows, len(rows) // 20) + [rows[-1]] * 30
        tables[table_name] = rows
    return write_tables(output_dir, **tables)


def _generate_colliding_rows(table_name: str, rng: random.Random) -> list[dict]:
    if table_name == "bank_mutations":
        return [
            _generate_colliding_mutation(mutation_id, rng)
            for mutation_id in range(50_000, 50_300)
        ]
    if table_name not in _COLUMN_VALUES:
        return []
    n_rows = {"relations": 150, "crm_contacts": 40, "agreements": 100}.get(
        table_name, 900
    )
    return [
        {"id": row_id, "account_id": -row_id, "relatienr": str(row_id)}
        | {
            column: rng.choice(values)
            for column, values in _COLUMN_VALUES[table_name].items()
        }
        for row_id in range(5000, 5000 + n_rows)
    ]


def _generate_colliding_mutation(mutation_id: int, rng: random.Random) -> dict:
    segment_choices = [
        [*_IBANS, "TOTAAL 2 POSTEN", "TOTAAL  POSTEN"],
        ["TESTNL2A"],
        _NAMES,
        ["", "", "1810000000050000", "1810000000050010", "1810000009999990"],
        ["", "NONREF"],
    ]
    description = " ".join(filter(None, map(rng.choice, segment_choices)))
    lines = [(rng.choice(["5", "10.0"]), rng.choice(_ACCOUNTS))] * rng.randint(0, 2)
    return mutation(
        mutation_id, description, lines, datum=f"{rng.choice(_DATES)}T23:59:59"
    )


def _corrupt_fields(row: dict, fields: Sequence[pa.Field], rng: random.Random) -> dict:
    corrupted = {
        field.name: _corrupt_value(row.get(field.name), field.type, rng)
        for field in fields
        if field.name not in _PROTECTED_COLUMNS
    }
    return row | corrupted


def _corrupt_value(value: object, data_type: pa.DataType, rng: random.Random) -> object:
    draw = rng.random()
    if value is None or draw < 0.03:
        return None
    if pa.types.is_struct(data_type):
        return _corrupt_fields(value, list(data_type), rng)
    if pa.types.is_list(data_type):
        return [_corrupt_value(item, data_type.value_type, rng) for item in value]
    if draw < 0.06:
        return rng.choice(_EDGE_CASE_VALUES[data_type])
    if draw < 0.11 and isinstance(value, str):
        position = rng.randint(0, len(value))
        with_extra_char = value[:position] + rng.choice("é\n  _<&") + value[position:]
        return rng.choice(
            [value.swapcase(), f"{value}  ", f" {value}", f"{value}\n", with_extra_char]
        )
    return value
