"""Tests for bank feed processing, using synthetic transactions with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from almoner.operators.bank_feed import import_transactions
from almoner.plans import banking
from almoner.rules import DEFAULT_RULES, override_rules
from almoner.sources.tables import read_table
from tests.building import crm_contact, mutation, make_recodes
from tests.comparing import assert_rows, read_output_table

ACCOUNT = "NL00TEST0000000007 TESTNL2A"

MUTATIONS = [
    mutation(
        1, f"{ACCOUNT} Iemand 1810000000001350 NONREF", [("5", "8100"), ("6", "4000")]
    ),
    mutation(2, f"{ACCOUNT} A.B. VAN BERGEN"),
    mutation(3, f"{ACCOUNT} C. Smit"),
    mutation(4, f"{ACCOUNT} Fam. Bos 1810000000001400"),
    mutation(5, "TOTAAL 12 POSTEN", []),
]


@pytest.fixture
def feed(tables):
    contacts = [
        *(
            crm_contact(135, "P. Boer"),
            crm_contact(136, " A.C. van Bergen", contact_type=None),
        ),
        *(
            crm_contact(137, "C. Smit"),
            crm_contact(138, "c. smit"),
            crm_contact(139, "D. Smit"),
        ),
        crm_contact(140, "Fam. Bos", contact_type="Household"),
    ]
    recodes = make_recodes(account={"8100": "Vrij"}, financial_type={"Vrij": "6"})
    reference_tables = {"crm_contacts": contacts, "recodes": recodes}
    return lambda rows, **extra_tables: tables(
        bank_mutations=rows, **reference_tables, **extra_tables
    )


def test_parses_payer_fields_from_description(spark, tables):
    cases = {
        f"{ACCOUNT} A. Boer 1810000000001350 NONREF": ("TESTNL2A", 135, "A. Boer"),
        f"{ACCOUNT} A. Boer 1830000000001350": (
            "TESTNL2A",
            None,
            "A. Boer 1830000000001350",
        ),
        f"{ACCOUNT} NONREF NONREF": ("TESTNL2A", None, "NONREF"),
        f"{ACCOUNT} ": ("TESTNL2A", None, ""),
        f"{ACCOUNT} a\rb": ("TESTNL2A", None, "a\rb"),
        f"{ACCOUNT} a\nb": ("TESTNL2A", None, None),
        "ÉVERWIJKS é1810000000001350": ("VERWIJKS", 135, "é"),
        "_TESTNL2A x1810000000001350": (None, None, None),
    }
    data_dir = tables(
        bank_mutations=[mutation(n, text) for n, text in enumerate(cases)]
    )
    lines_df = import_transactions(
        read_table(spark, data_dir, "bank_mutations"), DEFAULT_RULES.bank
    )
    assert_rows(
        lines_df.select("mutation_id", "party_bic", "contact_id", "name"),
        [(n, *expected) for n, expected in enumerate(cases.values())],
    )


def test_incremental_import_appends_only_new_lines(spark, tables, out_dir):
    expense = mutation(1, "a", [("1.5", "4000"), ("1,5", None)], soort="GeldUitgegeven")
    banking.import_bank_transactions(
        spark, tables(bank_mutations=[expense] * 2), out_dir
    )
    data_dir = tables(
        bank_mutations=[expense, mutation(2, None, [], datum="2018-02-30T00:00:00")]
    )
    lines_df = banking.import_bank_transactions(spark, data_dir, out_dir)

    booked_at = datetime(2018, 3, 25, 2, 30)
    assert_rows(
        lines_df.select("mutation_id", "line_no", "amount", "booking_date"),
        [(1, 1, -1.5, booked_at), (1, 2, None, booked_at), (2, 0, None, None)],
    )
    problems_df = read_output_table(spark, out_dir, "bank_transaction_problems")
    assert_rows(problems_df, [(1, 2, True, False), (2, 0, True, True)])


def test_each_line_is_processed_exactly_once(spark, feed, out_dir):
    banking.process_bank_feed(spark, feed(MUTATIONS[:3]), out_dir)
    assert banking.process_bank_feed(spark, feed(MUTATIONS * 2), out_dir).count() == 6
    booking_date = date(2018, 3, 25)
    assert_rows(
        read_output_table(spark, out_dir, "bank_contributions"),
        [(1, 1, 135, 5, booking_date, 6, 5), (2, 1, 136, 10, booking_date, 6, 5)],
    )
    assert_rows(
        read_output_table(spark, out_dir, "bank_ignored_lines").select(
            "mutation_id", "ignore_reason"
        ),
        [(1, "not_income"), (5, "batch_total")],
    )
    assert_rows(
        read_output_table(spark, out_dir, "bank_review_lines").select("mutation_id"),
        [(3,), (4,)],
    )


def test_review_queue_contains_tied_and_household_matches(spark, feed):
    queue_df = banking.bank_review_queue(spark, feed(MUTATIONS))
    default_suggestions = [(1, "manual", None, 0.5, 6), (2, "ignore", None, 0.1, None)]
    assert_rows(
        queue_df.drop("line_no"),
        [
            *(
                (mutation_id, *row)
                for mutation_id in (3, 4)
                for row in default_suggestions
            ),
            (3, 3, "contact", 137, 1.0, 6),
            (3, 4, "contact", 138, 1.0, 6),
            (3, 5, "contact", 139, 6 / 7, 6),
            (4, 3, "contact", 140, 1.0, 6),
        ],
    )


def test_ignore_patterns_and_thresholds_are_configurable(spark, feed):
    ignore_smit = {"reason": "staff", "column": "name", "pattern": "Smit"}
    strict_matching = {"min_score": 1, "skipped_types": []}
    rules = override_rules(
        {"bank": {"ignore_rules": [ignore_smit], "automatic": strict_matching}}
    )
    outcomes_df = banking.process_bank_feed(spark, feed(MUTATIONS[1:]), rules=rules)
    assert_rows(
        outcomes_df.select("mutation_id", "outcome"),
        [(2, "review"), (3, "ignored"), (4, "created"), (5, "review")],
    )


def test_contributions_are_enriched_with_campaign_and_account_name_when_available(
    spark, feed, out_dir
):
    unnormalized_iban = "nl00 test 0000 0000 07"
    lookup_tables = {
        "mutation_campaigns": [
            {"mutation_id": n, "campaign_id": 3} for n in (2, 2, 99)
        ],
        "bank_account_names": [
            {"account_id": account_id, "iban": iban, "name_id": name_id}
            for account_id, iban, name_id in [
                (5, unnormalized_iban, 9),
                (6, ACCOUNT[:18], 1),
                (7, None, 2),
            ]
            + [(8, "NL00TEST8", None), (9, "NL00TEST8", 4)]
        ],
    }
    new_mutations = [
        mutation(6, "NL00TEST8 1810000000001350"),
        mutation(7, "gift 1810000000001350"),
    ]
    banking.process_bank_feed(spark, feed(MUTATIONS[:1]), out_dir)
    banking.process_bank_feed(spark, feed(MUTATIONS, **lookup_tables), out_dir)
    banking.enrich_bank_contributions(
        spark, feed(MUTATIONS + new_mutations, **lookup_tables), out_dir
    )
    assert_rows(
        read_output_table(spark, out_dir, "bank_contributions")[
            "mutation_id", "campaign_id", "custom_14"
        ],
        [(1, None, None), (2, 3, 9), (6, None, None), (7, None, None)],
    )

    rules = override_rules(
        {"bank": {"propagated_columns": {"account_id": "a", "purpose": "b"}}}
    )
    enriched_df = banking.enrich_bank_contributions(
        spark, feed(MUTATIONS[:1], **lookup_tables), rules=rules
    )
    assert_rows(enriched_df.select(enriched_df.columns[7:]), [(5, "8100")])
