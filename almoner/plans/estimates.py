"""Approximate queries that use sketches and similarity search to avoid large shuffles."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from almoner.functions.attributes import extract_holder
from almoner.functions.columns import evaluate_once, alias_columns
from almoner.functions.names import normalize_alphanumeric
from almoner.functions.text import extract_first_match
from almoner.operators.bank_accounts import get_bank_attributes
from almoner.plans.inputs import read_gifts
from almoner.relational.rewrite import union_by_name
from almoner.relational.trigrams import TrigramMatcher
from almoner.rules import DEFAULT_RULES, Rules
from almoner.schemas import MONEY
from almoner.sources.tables import read_table

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DONOR_SKETCH_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a rank error of about 0.1%.
_SKETCH_ITEMS = 2000
_CENT = Decimal("0.01")


def approx_donor_counts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the number of distinct donors per income account and year.

    Year 0 and account ``all`` are rollup totals. They are unions of the per-group sketches, so
    the ledger is scanned once and each donor is counted once per total.
    """
    sketches = (
        read_gifts(spark, data_dir, rules)
        .groupBy("account", "year")
        .agg(
            *alias_columns(
                gifts=count("*"),
                donors=hll_sketch_agg("contact_id", _DONOR_SKETCH_BITS),
            )
        )
        .withColumn("account", explode(array("account", lit("all"))))
        .withColumn("year", explode(array("year", lit(0))))
    )
    # The grand total is reported even if there are no gifts.
    zero_total = spark.range(1, numPartitions=1).select(
        alias_columns(account=lit("all"), year=lit(0), gifts=lit(0))
    )
    return (
        union_by_name(sketches, zero_total)
        .groupBy("account", "year")
        .agg(
            F.sum("gifts").alias("gift_count"),
            hll_sketch_estimate(hll_union_agg("donors", True)).alias("donor_estimate"),
        )
    )


def approx_gift_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the p50, p90 and p99 gift amounts per income account without a full sort.

    The KLL sketch stores integer cents. ``percentile_approx`` uses doubles and could return an
    amount that does not occur in the data.
    """
    cents = (col("amount") * 100).cast("bigint")
    sketches = (
        read_gifts(spark, data_dir, rules)
        .groupBy("account")
        .agg(
            *alias_columns(
                gift_count=count("*"),
                sketch=kll_sketch_agg_bigint(cents, _SKETCH_ITEMS),
            )
        )
    )
    quantiles = {
        name: (kll_sketch_get_quantile_bigint("sketch", lit(rank)) * _CENT).cast(MONEY)
        for name, rank in _QUANTILES.items()
    }
    return sketches.select("account", "gift_count", *alias_columns(**quantiles))


def approx_frequent_payers(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find the IBANs that appear in at least ``share`` of the bank mutations containing an IBAN.

    Counts come from a frequent-items sketch with a frequency error below ``error / 2``, so every
    IBAN at or above ``share`` is returned and none below ``share - error``.
    """
    iban = evaluate_once(extract_first_match("omschrijving", rules.bank.iban_pattern))
    mutations = read_table(spark, data_dir, "bank_mutations")
    payers = mutations.select("mutation_id", iban.alias("iban")).distinct().dropna()
    top_k = math.ceil(1 / (share - error))
    max_tracked = max(top_k, math.ceil(8 / error))
    sketch = payers.agg(
        *alias_columns(
            mutations=count("*"),
            top=expr(f"approx_top_k(iban, {top_k}, {max_tracked})"),
        )
    )
    return (
        sketch.select(
            "mutations", inline("top").alias("party_iban", "mutation_estimate")
        )
        .filter(col("mutation_estimate") >= (share - error / 2) * col("mutations"))
        .drop("mutations")
    )


def approx_holder_matches(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.7
) -> DataFrame:
    """Fuzzy-match each bank account holder to the CRM contact with the most similar name.

    Names are compared by trigram similarity, which tolerates misspellings and different word order.
    """
    accounts = get_bank_attributes(read_table(spark, data_dir, "relation_attributes"))
    holders = accounts.select(
        normalize_alphanumeric(extract_holder("remark")).alias("name")
    )
    contacts = read_table(spark, data_dir, "crm_contacts").select(
        "id", normalize_alphanumeric("display_name").alias("name")
    )
    matches = TrigramMatcher(min_similarity).run(holders, contacts)
    return matches.select(*alias_columns(holder="name", contact_id="id"), "similarity")
