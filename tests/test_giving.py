"""Tests for the giving reports, using synthetic gifts and hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from almoner.plans import giving
from tests.building import (
    UNKNOWN_DATE,
    make_agreement,
    make_attribute,
    crm_contact,
    make_posting,
    make_recodes,
    relation,
)
from tests.comparing import assert_rows


def make_gift(
    contact_id: int | str,
    year: int,
    amount: int = 10,
    month: int = 5,
    **overrides: object,
) -> dict:
    return make_posting(
        contact_id, boekdatum=date(year, month, 7), bedrag=Decimal(amount), **overrides
    )


NON_INCOME_POSTINGS = [
    make_posting(boekdatum=UNKNOWN_DATE),
    make_posting(rekening="4000"),
    make_posting(deb_cred="c"),
]


def test_annual_statement_has_null_previous_net_after_gap_year(spark, tables):
    postings = [
        make_gift(135, 2013),
        make_gift("135", 2013, -3),
        make_gift(135, 2014, 4, deb_cred="D"),
    ]
    postings += [
        make_gift(135, 2016),
        make_gift(999, 2015),
        make_posting(bedrag=None),
        *NON_INCOME_POSTINGS,
    ]
    data_dir = tables(relations=[relation(135, na1="Bos ")], postings=postings)
    assert_rows(
        giving.annual_donor_statements(spark, data_dir),
        [
            (135, 2013, "Bos ", 2, 7, 0, 7, None),
            (135, 2014, "Bos ", 0, 0, 4, -4, 7),
            (135, 2016, "Bos ", 1, 10, 0, 10, None),
        ],
    )


def test_contact_overview_counts_only_migrated_records_and_includes_every_contact(
    spark, tables
):
    data_dir = tables(
        relations=[relation(135), relation(136)],
        relation_attributes=[
            make_attribute(135, attribute_type, "")
            for attribute_type in ("TN", "tn ", "EA", "WW")
        ]
        + [make_attribute(135, "IB", "", generiek=1)],
        note_headers=[{"sleutel": key} for key in ("ASS135", "ass0135", "pol135")],
        agreements=[
            make_agreement(135),
            make_agreement(135, verwijderd=1),
            make_agreement(135, vervalper=" "),
        ],
        postings=[
            make_gift(135, 2012),
            make_gift(135, 2014, 5),
            make_gift(135, 2017, 0),
            *NON_INCOME_POSTINGS,
        ],
    )
    assert_rows(
        giving.contact_overview(spark, data_dir),
        [
            (135, 2, 1, 0, 2, 1, 2, 15, date(2012, 5, 7), date(2014, 5, 7)),
            (136, 0, 0, 0, 0, 0, 0, 0, None, None),
        ],
    )


def test_retention_cohorts_count_donor_as_reactivated_after_gap_year(spark, tables):
    years_by_donor = {
        35: (2012, 2012, 2013, 2014),
        36: (2012, 2014),
        37: (2014,),
        34: (2011,),
    }
    postings = [
        make_gift(contact_id, year)
        for contact_id, years in years_by_donor.items()
        for year in years
    ]
    assert_rows(
        giving.donor_retention_cohorts(
            spark, tables(postings=postings + NON_INCOME_POSTINGS)
        ),
        [
            (2012, 2012, 2, 2, 0, 30, 1.0),
            (2012, 2013, 2, 1, 0, 10, 0.5),
            (2012, 2014, 2, 2, 1, 20, 1.0),
            (2014, 2014, 1, 1, 0, 10, 1.0),
        ],
    )


def test_household_giving_resolves_one_hop_and_breaks_donor_ties_by_lowest_id(
    spark, tables
):
    address_owners = {135: None, 136: 135, 137: 135, 138: 137, 139: 999}
    postings = [
        make_gift(137, 2015),
        make_gift(136, 2012, 4),
        make_gift(136, 2013, 6),
        make_gift(138, 2014),
    ]
    data_dir = tables(
        crm_contacts=[
            crm_contact(n, address_owner_id=owner_id)
            for n, owner_id in address_owners.items()
        ],
        postings=[*postings, make_gift(139, 2016), make_gift(999, 2016)],
    )
    assert_rows(
        giving.household_giving(spark, data_dir),
        [
            (135, 2, 3, 20, date(2015, 5, 7), 136),
            (137, 1, 1, 10, date(2014, 5, 7), 138),
            (139, 1, 1, 10, date(2016, 5, 7), 139),
        ],
    )


def test_monthly_income_aggregates_merged_accounts_and_resets_running_total_yearly(
    spark, tables
):
    postings = [
        make_gift("", 2015, month=1),
        make_gift(1, 2015, month=1, rekening="8079"),
    ]
    postings += [
        make_gift(1, 2015, 3, month=12, deb_cred="D"),
        make_gift(1, 2016, month=1, dagboek="MEMO"),
    ]
    postings += [make_gift(1, 2016, month=1, rekening="8081"), *NON_INCOME_POSTINGS]
    data_dir = tables(postings=postings, recodes=make_recodes(account={"8100": "Vrij"}))
    assert_rows(
        giving.monthly_income_by_type(spark, data_dir),
        [
            ("Vrij", date(2015, 1, 1), 2, 20, 20),
            ("Vrij", date(2015, 12, 1), 1, -3, 17),
            ("Vrij", date(2016, 1, 1), 1, 10, 10),
            ("8080", date(2016, 1, 1), 1, 10, 10),
        ],
    )


def test_top_donors_break_ties_by_lowest_id_and_compute_share_over_all_donors(
    spark, tables
):
    postings = [make_gift(contact_id, 2016, 8) for contact_id in range(145, 135, -1)]
    postings += [
        make_gift(200, 2016),
        make_gift(200, 2016),
        make_gift(34, 2016, 500),
        make_gift(145, 2017),
    ]
    assert_rows(
        giving.top_donors_per_fund(spark, tables(postings=postings)),
        [("8100", 2016, 1, 200, 20, 0.2), ("8100", 2017, 1, 145, 10, 1.0)]
        + [("8100", 2016, rank, 134 + rank, 8, 0.08) for rank in range(2, 11)],
    )
