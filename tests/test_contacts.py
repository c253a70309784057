"""Tests for the contact table and CRM loads, using a small dataset with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from almoner.plans import duplicates
from almoner.plans.contacts import select_contacts_by_codes
from almoner.rules import override_rules
from tests.building import (
    UNKNOWN_DATE,
    make_attribute,
    crm_contact,
    make_phone,
    make_posting,
    make_recodes,
    relation,
    write_tables,
)
from tests.comparing import assert_rows, connect_duckdb, read_output_table

HOME_ADDRESS = {
    "ad1": "Laan",
    "huisnr": "12-a",
    "pos": "1234 AB",
    "pla": "Dorp",
    "lan": "001",
}
HEAD_OF_HOUSEHOLD = {
    "tit": "Dhr.",
    "na2": "P.",
    "hisn": "de",
    "na1": "Boer-Smit",
    "voornaam": "Piet",
}


@pytest.fixture(scope="module")
def administration(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("administration"),
        relations=[
            relation(
                135,
                **HOME_ADDRESS,
                **HEAD_OF_HOUSEHOLD,
                cod="SYM",
                mutd=UNKNOWN_DATE,
                opc="ab ",
            ),
            relation(
                "136",
                **HOME_ADDRESS | {"huisnr": "12a", "pos": "1234 ab"},
                na2="Anna",
                cod="SYH",
            ),
            relation(
                137,
                **HOME_ADDRESS,
                tit="Stg.",
                na2="Goede",
                na1="Doelen",
                cod="TGNKDIOPA",
            ),
            relation(72, **HOME_ADDRESS, voornaam="geenSYHhoofdadres", cod="SYM"),
            *(relation(number) for number in (34, 900, "900", "", None, "12X")),
        ],
        relation_attributes=[
            make_phone(135, "fax", "FAX"),
            make_phone(135, "010-3", "TEL", volgnummer=3, informatie="Mw./Sara//"),
            make_phone(135, "010-7", "TEL", volgnummer=7),
            make_phone(135, "06-2", "MOB", volgnummer=2, informatie="Dhr./Tom//"),
            make_attribute(135, "EA", "sara@example.org", informatie="Mw./Sara//"),
            make_attribute(
                135,
                "EA",
                "p@example.org,,q@example.org",
                volgnummer=2,
                informatie="/piet",
            ),
            make_attribute(
                135,
                "IB",
                f"NL00{'':17}TESTNL2A",
                volgnummer=2,
                informatie="Boer  ;Dorp",
            ),
        ],
        code_book=[{"tabelnr": "002", "waarde": "001", "omschrijv": "Oudland    07"}],
        recodes=make_recodes(
            editor={"AB": "71", "CD": "71", "EF": "72", "GH": "2"},
            country={"Oudland": "Nieuwland", "Nieuwland": "Nieuwstland"},
        ),
        crm_contacts=[
            crm_contact(2, "Nameless"),
            crm_contact(135, "Trial"),
            crm_contact(500),
        ],
        editors=[
            {"contact_id": 71, "first_name": "", "initials": "", "last_name": "Pen"},
            {"contact_id": 72, "last_name": "Taken"},
        ],
        crm_phones=[
            {"id": phone_id, "contact_id": contact_id, "phone": "old"}
            for phone_id, contact_id in [(1, 2), (2, None), (9, 135), (3, 136)]
        ],
    )


def test_segments_are_configurable(spark, administration):
    segments = {"quiet": {"any_of": ["opa", "SYH"], "none_of": ["TGN"]}}
    rules = override_rules({"contacts": {"segments": segments}})
    assert_rows(
        select_contacts_by_codes(spark, administration, rules), [("quiet", 136)]
    )


def test_merge_reassigns_all_references_to_surviving_contact(spark, tables, out_dir):
    data_dir = tables(
        relations=[
            relation(99, **HOME_ADDRESS, na1="Bos"),
            relation(200, **HOME_ADDRESS, na1="B.OS"),
            relation(""),
        ],
        postings=[make_posting(number) for number in (200, "200", 99, "", None)],
        note_headers=[{"sleutel": "ASS0000200"}, {"sleutel": "pol0000200"}],
    )
    report_df = duplicates.merge_duplicate_contacts(spark, data_dir, out_dir)
    assert_rows(report_df, [(200, 99, 0, 0, 2, 1)])

    def read_merged_column(table, column):
        return read_output_table(spark, out_dir, f"merged_{table}").select(column)

    assert_rows(read_merged_column("relations", "relatienr"), zip(["0000099", ""]))
    assert_rows(
        read_merged_column("postings", "relatienr"),
        zip(["0000099", "099", "0000099", "", None]),
    )
    assert_rows(
        read_merged_column("note_headers", "sleutel"), zip(["ASS0000099", "pol0000200"])
    )
