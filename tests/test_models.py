"""Tests for model accuracy on held-out rows and for leakage from those rows into predictions."""

from __future__ import annotations

from datetime import date

import pandas as pd
import pytest

from almoner.models.contact_type import learn_contact_type
from almoner.models.donor_history import learn_donor_lapse, learn_reversal_risk
from almoner.models.gift_account import learn_gift_account
from almoner.models.payer_match import learn_payer_match
from almoner.plans.banking_sql import FEED_CTE
from almoner.plans.shared_sql import (
    CONTACT_NUMBER,
    CONTACTS_CTE,
    GIFTS_CTE,
    IS_DIRECT_DEBIT,
    has_any_code_sql,
)
from tests.building import (
    crm_contact,
    make_direct_debit,
    mutation,
    make_posting,
    relation,
)
from tests.comparing import assert_matches_sql, assert_rows


def simulate_outcomes(
    predictions_df, label_col: str, probability_col: str
) -> pd.DataFrame:
    scored = pd.DataFrame(
        predictions_df.select(label_col, probability_col).collect(),
        columns=["label", "chance"],
    )
    assert scored.chance.between(0, 1).all()
    return scored


def compute_roc_auc(scored: pd.DataFrame) -> float:
    positives = scored.label.sum()
    negatives = (~scored.label).sum()
    rank_sum = scored.chance.rank()[scored.label].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_gift_account_accuracy(spark, large_sample_dir):
    predictions_df = learn_gift_account(spark, large_sample_dir)
    expected_sql = f"""WITH {GIFTS_CTE}
        SELECT document, doc_regel, omschrijv, rekening AS account FROM gifts WHERE year > 2016"""
    assert_matches_sql(
        predictions_df.drop("predicted_account"), large_sample_dir, expected_sql
    )
    rows = predictions_df.collect()
    assert all(row.predicted_account for row in rows)
    assert sum(row.account == row.predicted_account for row in rows) >= 0.8 * len(rows)


def test_contact_type_auc(spark, large_sample_dir):
    predictions_df = learn_contact_type(spark, large_sample_dir)
    expected_sql = f"""WITH {CONTACTS_CTE}
        SELECT contact_id, contact_id % 5 = 0 AS held_out, {has_any_code_sql("TGN")} AS is_org FROM contacts"""
    assert_matches_sql(
        predictions_df.drop("org_probability"), large_sample_dir, expected_sql
    )
    assert (
        compute_roc_auc(
            simulate_outcomes(
                predictions_df.where("held_out"), "is_org", "org_probability"
            )
        )
        >= 0.9
    )


def test_payer_match_accuracy(spark, large_sample_dir):
    predictions_df = learn_payer_match(spark, large_sample_dir)
    expected_sql = f"""WITH {FEED_CTE}
        SELECT mutation_id, id AS quoted_id, id IS NOT NULL AND mutation_id % 5 = 0 AS held_out
        FROM mutations LEFT JOIN crm_contacts ON id = quoted_id"""
    assert_matches_sql(
        predictions_df.drop("predicted_id", "confidence"),
        large_sample_dir,
        expected_sql,
    )
    rows = predictions_df.collect()
    assert all((row.predicted_id is None) == (row.confidence is None) for row in rows)
    is_correct = [row.predicted_id == row.quoted_id for row in rows if row.held_out]
    assert sum(is_correct) >= 0.9 * len(is_correct)


def test_donor_lapse_auc_and_calibration(spark, large_sample_dir):
    predictions_df = learn_donor_lapse(spark, large_sample_dir)
    expected_sql = f"""WITH {GIFTS_CTE}
        SELECT contact_id, max(boekdatum) FILTER (year < 2017) AS last_gift_date,
               NOT bool_or(year = 2017) AS lapsed
        FROM gifts GROUP BY contact_id HAVING bool_or(year = 2016)"""
    assert_matches_sql(
        predictions_df.drop("lapse_probability"), large_sample_dir, expected_sql
    )
    scored = simulate_outcomes(predictions_df, "lapsed", "lapse_probability")
    assert compute_roc_auc(scored) >= 0.7
    assert abs(scored.chance.mean() - scored.label.mean()) <= 0.05


def test_reversal_risk_auc(spark, large_sample_dir):
    predictions_df = learn_reversal_risk(spark, large_sample_dir)
    expected_sql = f"""
        SELECT {CONTACT_NUMBER} AS contact_id,
               count(*) FILTER ({IS_DIRECT_DEBIT}
                                AND boekdatum BETWEEN '1970-01-02' AND '2016-12-31')
                   AS earlier_debits,
               count(*) FILTER (storno = 'J' AND year(boekdatum) = 2017) > 0 AS reversed
        FROM postings WHERE contact_id IS NOT NULL GROUP BY contact_id
        HAVING bool_or({IS_DIRECT_DEBIT} AND year(boekdatum) = 2017)"""
    assert_matches_sql(predictions_df.drop("risk"), large_sample_dir, expected_sql)
    assert (
        compute_roc_auc(simulate_outcomes(predictions_df, "reversed", "risk")) >= 0.65
    )


@pytest.mark.parametrize("job", [learn_donor_lapse, learn_reversal_risk])
def test_target_year_does_not_leak_into_model(spark, tables, job):
    def make_postings(year: int, offset: int) -> list[dict]:
        payer_ids = [
            contact_id
            for contact_id in range(100, 140)
            if (contact_id + year + offset) % 4
        ]
        debits = [
            make_direct_debit(contact_id, date(year, 1 + contact_id % 12, 26))
            for contact_id in payer_ids
        ]
        return debits + [
            debit | {"deb_cred": "D", "storno": "J"} for debit in debits[offset::5]
        ]

    def predict_probabilities(offset: int) -> dict[int, float]:
        data_dir = tables(
            postings=make_postings(2015, 0)
            + make_postings(2016, 0)
            + make_postings(2017, offset)
        )
        return {row[0]: row[-1] for row in job(spark, data_dir).collect()}

    baseline = predict_probabilities(0)
    perturbed = predict_probabilities(1)
    assert len(set(baseline.values())) > 1
    assert all(
        baseline[n] == pytest.approx(perturbed[n], abs=1e-5)
        for n in baseline.keys() & perturbed.keys()
    )


def test_held_out_codes_do_not_leak_into_model(spark, tables):
    individuals = [relation(n, tit="Dhr.") for n in (101, 102, 103)]
    data_dir = tables(relations=[*individuals, relation(105, tit="Stg.", cod="TGN")])
    assert (
        learn_contact_type(spark, data_dir).select("org_probability").distinct().count()
        == 1
    )


def test_payment_reference_does_not_leak_into_own_prediction(spark, tables):
    data_dir = tables(
        bank_mutations=[
            mutation(1, "NL00TEST0000000001 Boer 1810000000001350"),
            mutation(2, "nl00test0000000001"),
            mutation(5, "NL00TEST0000000002 Smit 1810000000001360"),
            mutation(6, "NL00TEST0000000002 Smit"),
            mutation(7, None),
        ],
        crm_contacts=[crm_contact(135), crm_contact(136)],
    )
    assert_rows(
        learn_payer_match(spark, data_dir).select("mutation_id", "predicted_id"),
        [(1, None), (2, 135), (5, None), (6, None), (7, None)],
    )


def test_unseen_accounts_and_words_fall_back_to_most_frequent_account(spark, tables):
    train_rows = [make_posting(omschrijv="gift")] * 12 + [
        make_posting(omschrijv="Put", rekening="8090")
    ] * 9
    descriptions = ["voor de PUT", "nieuw", None]
    test_rows = [
        make_posting(omschrijv=text, rekening="8999", boekdatum=date(2017, 1, 1))
        for text in descriptions
    ]
    predictions_df = learn_gift_account(spark, tables(postings=train_rows + test_rows))
    accounts_df = predictions_df.select("omschrijv", "predicted_account")
    assert_rows(accounts_df, zip(descriptions, ["8090", "8100", "8100"]))
