"""Predict donor lapse and direct-debit reversals from ledger history.

Both models train on the previous year, using features as of its start and labels from its outcomes.
They then score features as of the start of ``year``, so no data from ``year`` leaks into training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    log,
    log1p,
    try_divide,
    when,
)

from almoner.functions.columns import alias_columns
from almoner.functions.dates import date_literal, is_after_epoch
from almoner.models.logistic import build_feature_vector, fit_scorer
from almoner.operators.contacts import with_contact_id
from almoner.operators.ledger import is_direct_debit, is_reversal
from almoner.plans.inputs import read_gifts
from almoner.rules import DEFAULT_RULES, Rules
from almoner.sources.scratch import materialize
from almoner.sources.tables import read_table


def learn_donor_lapse(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, year: int = 2017
) -> DataFrame:
    """Return each prior-year donor's probability of not giving in ``year``, with the actual outcome."""
    history = (
        read_gifts(spark, data_dir, rules)
        .groupBy("contact_id", "year")
        .agg(
            count("*").alias("gifts"),
            count_if(is_direct_debit(rules.ledger)).alias("debits"),
            F.sum("amount").alias("amount"),
            F.max("gift_date").alias("last_date"),
        )
    )
    history = materialize(history, "giving-years")
    scorer = fit_scorer(
        materialize(_build_lapse_examples(history, year - 1), "examples"), "lapsed"
    )
    return scorer.score(_build_lapse_examples(history, year), "lapse_probability").drop(
        "features"
    )


def learn_reversal_risk(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, year: int = 2017
) -> DataFrame:
    """Return the reversal probability and actual outcome for each direct-debit payer in ``year``."""
    is_debit = is_direct_debit(rules.ledger)
    postings = read_table(spark, data_dir, "postings")
    history = (
        with_contact_id(
            postings.filter((is_debit | is_reversal()) & is_after_epoch("boekdatum"))
        )
        .dropna(subset="contact_id")
        .groupBy("contact_id", F.year("boekdatum").alias("year"))
        .agg(
            *alias_columns(debits=count_if(is_debit), reversals=count_if(is_reversal()))
        )
    )
    history = materialize(history, "collection-years")
    train_df = materialize(_build_reversal_examples(history, year - 1), "examples")
    scorer = fit_scorer(train_df, "reversed", penalty=0.02)
    return scorer.score(_build_reversal_examples(history, year), "risk").drop(
        "features"
    )


def _build_lapse_examples(history: DataFrame, year: int) -> DataFrame:
    """Build labels and recency, frequency, amount and payment method features for prior-year donors."""
    years_ago = year - col("year")
    last_gift_date = F.max(when(years_ago > 0, col("last_date")))
    days_since_last_gift = datediff(date_literal(f"{year}-01-01"), last_gift_date)
    recent_gifts = _sum_if(years_ago == 1, "gifts")
    debit_share = try_divide(_sum_if(years_ago == 1, "debits"), recent_gifts)
    log_missed_gifts = log1p(days_since_last_gift * recent_gifts / 365)
    features = [
        days_since_last_gift / 365,
        log1p(recent_gifts),
        log1p(_sum_if(years_ago == 2, "gifts")),
        log1p(_sum_if(years_ago > 2, "gifts")),
        log1p(try_divide(_sum_if(years_ago == 1, "amount"), recent_gifts)),
        count_if(years_ago > 0),
        try_divide(count_if(years_ago > 0), F.max(years_ago)),
        F.max(years_ago) == 1,
        debit_share,
        log_missed_gifts,
        log_missed_gifts * debit_share,
    ]
    donors = history.groupBy("contact_id").agg(
        last_gift_date.alias("last_gift_date"),
        (_sum_if(years_ago == 0, "gifts") == 0).alias("lapsed"),
        build_feature_vector(features).alias("features"),
    )
    return donors.filter(F.year("last_gift_date") == year - 1)


def _build_reversal_examples(history: DataFrame, year: int) -> DataFrame:
    """Build labels and debit and reversal history features for the payers in ``year``."""
    years_ago = year - col("year")
    prior_debits = _sum_if(years_ago > 0, "debits")
    prior_reversals = _sum_if(years_ago > 0, "reversals")
    features = [
        log((prior_reversals + 0.25) / (prior_debits + 10)),
        log1p(prior_reversals),
        log1p(_sum_if(years_ago == 1, "reversals")),
        log1p(_sum_if(years_ago == 1, "debits")),
        prior_debits == 0,
        _sum_if(years_ago > 1, "debits") == 0,
    ]
    payers = history.groupBy("contact_id").agg(
        prior_debits.alias("earlier_debits"),
        (_sum_if(years_ago == 0, "reversals") > 0).alias("reversed"),
        (_sum_if(years_ago == 0, "debits") > 0).alias("is_paying"),
        build_feature_vector(features).alias("features"),
    )
    return payers.filter("is_paying").drop("is_paying")


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))
