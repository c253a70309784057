"""Tests for audits and reconciliations, using synthetic edge cases with hand-computed results."""

from __future__ import annotations

from datetime import date

from almoner.plans import audits, banking
from tests.building import (
    UNKNOWN_DATE,
    make_agreement,
    make_attribute,
    crm_contact,
    make_direct_debit,
    mutation,
    make_phone,
    make_posting,
    make_recodes,
    relation,
)
from tests.comparing import assert_rows

IBAN = "NL00TEST1"


def test_misaligned_code_match_is_reported_only_without_aligned_match(spark, tables):
    codes = {135: "wakord", 136: "WAKORDKOR", 137: "ABCXXSYM", 138: None, 34: "WAKORD"}
    data_dir = tables(
        relations=[relation(number, cod=cod) for number, cod in codes.items()]
    )
    assert_rows(
        audits.audit_code_straddles(spark, data_dir),
        [(135, "KOR", 3, "WAKORD"), (137, "SYM", 6, "XXSYM")],
    )


def test_attribute_audit_assigns_first_matching_outcome(spark, tables):
    data_dir = tables(
        relations=[relation(135), relation(136), relation("136")],
        relation_attributes=[
            make_phone(136, "1", "FAX", generiek=1),
            make_phone(135, "1", "FAX", generiek=None),
            make_phone(135, "1", "fax ", volgnummer=7),
            *[make_phone(135, "1", "TEL", volgnummer=6)] * 3,
            make_attribute(135, "ib ", None, volgnummer=6),
            make_attribute(135, "IB", None, volgnummer=5),
            make_attribute(135, "EA", "", volgnummer=6, codebalk="FAX"),
            make_attribute(135, "WW", "another kind"),
        ],
    )
    assert_rows(
        audits.audit_lost_attributes(spark, data_dir),
        [("TN", outcome, 1) for outcome in ("no_contact", "generic", "fax", "eligible")]
        + [("TN", "slot_taken", 2), ("IB", "bad_slot", 1), ("IB", "no_value", 1)]
        + [("EA", "eligible", 1)],
    )


def test_contact_key_check_reports_first_matching_violation(spark, tables):
    keys = [None, " ", "12X", 34, 34, 35, 71, 72, 72, "72", 100_000_000, 100_000_001]
    editors = make_recodes(editor={"A": "71", "B": "72", "C": "34"})
    assert_rows(
        audits.check_contact_keys(
            spark, tables(relations=map(relation, keys), recodes=editors)
        ),
        [
            ("", "missing", 2, 2),
            ("12X", "malformed", 1, 1),
            ("34", "out_of_range", 2, 1),
            ("71", "editor_clash", 1, 1),
            ("72", "repeated", 3, 2),
            ("100000001", "out_of_range", 1, 1),
        ],
    )


def test_crm_diff_reports_every_mismatch_type(spark, tables):
    person = {"na2": " A. ", "hisn": None, "na1": "Bos"}
    data_dir = tables(
        relations=[relation(n, **person) for n in (135, 136, 137)]
        + [relation(n, na1="Kerk", cod="xtgn") for n in (138, 139)],
        crm_contacts=[
            crm_contact(135, " a. BOS "),
            crm_contact(136),
            crm_contact(138, "Kerk"),
        ]
        + [crm_contact(139, "Kerk."), crm_contact(140, "New"), crm_contact(34, "Kept")],
    )
    assert_rows(
        audits.diff_contacts_against_crm(spark, data_dir),
        [
            (136, "name", "Individual", "Individual", "A. Bos", None),
            (137, "legacy_only", "Individual", None, "A. Bos", None),
            (138, "type", "Organization", "Individual", "Kerk", "Kerk"),
            (139, "type_and_name", "Organization", "Individual", "Kerk", "Kerk."),
            (140, "crm_only", None, "Individual", None, "New"),
        ],
    )


def test_reference_is_orphaned_only_if_no_relation_matches(spark, tables):
    data_dir = tables(
        relations=[relation("1"), relation(135), relation(135)],
        relation_attributes=[
            make_attribute(number, "EA", "") for number in (1, 135, 7)
        ],
        agreements=[make_agreement("7 ")],
        postings=[
            make_posting(7),
            make_posting("7"),
            make_posting(""),
            make_posting(0),
        ],
        note_headers=[{"sleutel": key} for key in ("ASS08", "pol9", "ass9x", "ass135")],
    )
    assert_rows(
        audits.find_orphan_references(spark, data_dir),
        [("relation_attributes", 7, 1), ("postings", 7, 2), ("postings", 0, 1)]
        + [("note_headers", 8, 1)],
    )


def test_unmapped_values_include_null_and_blank_codes(spark, tables):
    data_dir = tables(
        relations=[
            relation(135, opc=code, lan="001") for code in ("ab ", "zz", "", " ", None)
        ]
        + [relation(136, opc="AB", lan="999")],
        code_book=[{"tabelnr": "002", "waarde": "001", "omschrijv": "Oudland"}],
        note_headers=[{"opc": None}],
        agreements=[
            make_agreement(135),
            make_agreement(135, p01n=""),
            make_agreement(9, p01n="1", verwijderd=1),
        ],
        postings=[
            make_posting(rekening=account) for account in ("8010", "8999", "4000")
        ],
        recodes=make_recodes(editor={"AB": "71"}, account={"8100": "Vrij"}),
    )
    assert_rows(
        audits.find_unmapped_values(spark, data_dir),
        [
            *(
                ("relations", "editor", *value_count)
                for value_count in [("ZZ", 1), ("", 2), (None, 1)]
            ),
            ("relations", "country", "999", 1),
            ("note_headers", "editor", None, 1),
            ("agreements", "account", "", 1),
            ("postings", "account", "8999", 1),
        ],
    )


def test_column_profiles_distinguish_null_from_empty_and_count_characters(
    spark, tables
):
    surnames = ["Bös😀", "Bös😀", "bös😀", "  ", "", None]
    data_dir = tables(
        relations=[relation(135, na1=name, tav=None) for name in surnames],
        postings=[
            make_posting(boekdatum=day)
            for day in (UNKNOWN_DATE, date(1969, 1, 1), None)
        ],
    )
    profiles = audits.profile_legacy_columns(spark, data_dir).collect()
    assert len(profiles) == 17 + 32
    assert set(map(tuple, profiles)) >= {
        ("relations", "na1", 6, 1, 2, 4, 4),
        ("relations", "tav", 6, 6, 0, 0, None),
        ("postings", "boekdatum", 3, 1, 1, 2, None),
    }


def test_shared_bank_accounts_count_distinct_relation_numbers(spark, tables):
    accounts = [
        (9, IBAN.lower(), " Bos ;A"),
        (135, f"{IBAN} BIC", "BOS"),
        (136, IBAN, ";B"),
    ]
    accounts += [
        ("x", IBAN, "Smit"),
        (135, "OWN", ""),
        ("135", "OWN", ""),
        (1, "", ""),
        (2, "", ""),
    ]
    data_dir = tables(
        relation_attributes=[
            make_attribute(n, "IB", value, informatie=holder)
            for n, value, holder in accounts
        ],
        agreements=[make_agreement(5, banknummer=f" {IBAN.lower()} ")] * 2
        + [make_agreement(5, banknummer=IBAN, vervalper=" ")],
    )
    assert_rows(audits.shared_bank_accounts(spark, data_dir), [(IBAN, 3, 9, 136, 1, 2)])


def test_payer_is_matched_only_if_iban_has_single_owner(spark, tables):
    owners = [
        (135, "nl00test1 BIC"),
        ("135", IBAN),
        (135, "NL00TEST2"),
        (136, "NL00TEST2"),
    ]
    descriptions = [f"from {IBAN}.", "NL00TEST2", "NL00TEST3", "nl00test1"]
    data_dir = tables(
        relation_attributes=[
            make_attribute(number, "IB", value) for number, value in owners
        ]
        + [
            make_attribute(135, "IB", "NL00TEST3", volgnummer=6),
            make_attribute(34, "IB", "NL00TEST3"),
        ],
        bank_mutations=[
            mutation(number, text) for number, text in enumerate(descriptions)
        ]
        * 2,
    )
    assert_rows(
        banking.bank_match_by_iban(spark, data_dir),
        [
            (0, IBAN, 1, 135, "matched"),
            (1, "NL00TEST2", 2, None, "ambiguous"),
            (2, "NL00TEST3", 0, None, "unknown"),
            (3, None, 0, None, "no_iban"),
        ],
    )


def test_batch_total_matches_up_to_three_days_after_last_debit(spark, tables):
    def make_batch_total(day: int, count: int) -> dict:
        lines = [("15", "8100"), ("5.0", "8100"), ("x", "8100")]
        return mutation(
            day, f"TOTAAL {count} POSTEN", lines, datum=f"2018-03-{day}T23:59:59"
        )

    data_dir = tables(
        postings=[
            make_direct_debit(9, date(2018, 3, n), document=d)
            for n in (1, 20)
            for d in "ba"
        ],
        bank_mutations=[
            make_batch_total(19, 2),
            make_batch_total(20, 3),
            make_batch_total(23, 2),
            make_batch_total(24, 2),
        ],
    )
    assert_rows(
        banking.check_batch_totals(spark, data_dir),
        [
            (19, 2, 20, None, None, "not_found"),
            (20, 3, 20, "a", 2, "count_differs"),
            (23, 2, 20, "a", 2, "agrees"),
            (24, 2, 20, None, None, "not_found"),
        ],
    )


def test_bank_line_matches_ledger_postings_up_to_three_days_later(spark, tables):
    postings = [
        make_posting(banknummer=IBAN, boekdatum=date(2018, 3, day))
        for day in (24, 28, 28, 29)
    ]
    data_dir = tables(
        postings=[*postings, postings[1] | {"deb_cred": "D"}],
        bank_mutations=[
            mutation(1, IBAN, [("10.01", "8100"), ("10", "8100"), ("10", "8080")])
        ]
        * 2
        + [mutation(2, IBAN, soort="GeldUitgegeven"), mutation(3, "no account")],
    )
    assert_rows(
        banking.match_feed_to_ledger(spark, data_dir),
        [(1, 2, date(2018, 3, 25), 10, 2, date(2018, 3, 28))],
    )
