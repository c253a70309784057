"""Flatten bank mutations into transactions, apply ignore rules and classify by purpose.

All operators support both streaming and batch input, except the purpose classification lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode_outer,
    transform,
    trim,
    when,
    zeroifnull,
)

from almoner.functions.columns import alias_columns
from almoner.functions.dates import parse_local_time
from almoner.functions.numbers import array_sum, key_number, parse_amount
from almoner.functions.text import contains_match, extract_first_match, remove_matches
from almoner.operators.recodes import join_recode
from almoner.rules import BankRules

MUTATION_LINES_PATH = "mutatieregels.cmutatielistregel"
LINE_KEY = ("mutation_id", "line_no")


def deduplicate_mutations(mutations: DataFrame) -> DataFrame:
    """Deduplicate on ``mutation_id``. Refetched mutations are exact copies, so any row will do."""
    return mutations.dropDuplicates(["mutation_id"])


def parse_mutations(mutations: DataFrame, rules: BankRules) -> DataFrame:
    """Deduplicate mutations, add ``booking_date`` and parse payer details from the description.

    The payer details are ``party_iban``, ``party_bic``, the ``contact_id`` in a payment reference,
    and the ``name`` between the BIC and a trailing payment reference.
    """
    with_description = deduplicate_mutations(mutations).withColumn(
        "description", remove_matches("omschrijving", rules.filler_pattern)
    )
    after_bic = extract_first_match("description", rules.name_pattern)
    return with_description.withColumns(
        {
            "booking_date": parse_local_time("datum"),
            "party_iban": extract_first_match("description", rules.iban_pattern),
            "party_bic": extract_first_match("description", rules.bic_pattern),
            "contact_id": extract_first_match(
                "description", rules.contact_pattern
            ).try_cast("bigint"),
            "name": trim(remove_matches(after_bic, rf"{rules.contact_pattern}\z")),
        }
    )


def flatten_mutations(mutations: DataFrame) -> DataFrame:
    """Explode mutations into one row per line, with ``line_no`` starting at 1.

    A mutation without lines yields a single row with ``line_no`` 0.
    """
    header_columns = [
        name
        for name in mutations.columns
        if name not in ("mutation_id", "mutatieregels")
    ]
    lines = mutations.select(
        "*", posexplode_outer(MUTATION_LINES_PATH).alias("_index", "_line")
    )
    line_no = coalesce(col("_index") + 1, lit(0))
    return lines.select(
        "mutation_id", line_no.alias("line_no"), *header_columns, "_line.*"
    )


def line_total() -> Column:
    """Return the unsigned sum of a mutation's parseable line amounts, or null if there are none."""
    return array_sum(transform(f"{MUTATION_LINES_PATH}.bedraginvoer", parse_amount))


def summarize_mutations(mutations: DataFrame) -> DataFrame:
    """Deduplicate mutations and replace their lines with ``line_count`` and ``line_total``."""
    summary = alias_columns(
        line_count=zeroifnull(array_size(MUTATION_LINES_PATH)), line_total=line_total()
    )
    return deduplicate_mutations(mutations).select("*", *summary).drop("mutatieregels")


def import_transactions(mutations: DataFrame, rules: BankRules) -> DataFrame:
    """Return one transaction per line of each distinct mutation, negating outgoing amounts."""
    amount = parse_amount("bedraginvoer")
    signed_amount = when(col("soort") == rules.spending_kind, -amount).otherwise(amount)
    return flatten_mutations(parse_mutations(mutations, rules)).select(
        *LINE_KEY,
        *alias_columns(amount=signed_amount, purpose="tegenrekeningcode"),
        "booking_date",
        col("booking_date").alias("value_date"),
        "description",
        "party_iban",
        "party_bic",
        "contact_id",
        "name",
        lit(rules.payment_instrument_id).alias("payment_instrument_id"),
    )


def apply_ignore_rules(transactions: DataFrame, rules: BankRules) -> DataFrame:
    """Add ``ignore_reason`` from the first matching rule, or null if none matches."""
    reasons = (
        when(contains_match(rule.column, rule.pattern), rule.reason)
        for rule in rules.ignore_rules
    )
    null_reason = lit(None).cast("string")
    return transactions.withColumn("ignore_reason", coalesce(*reasons, null_reason))


def add_purpose_classification(
    transactions: DataFrame, recodes: DataFrame
) -> DataFrame:
    """Look up ``label`` and ``financial_type_id`` by purpose. Both are null for ignored lines."""
    purpose = when(col("ignore_reason").isNull(), col("purpose"))
    with_label = join_recode(transactions, recodes, "account", purpose, "label")
    with_type = join_recode(
        with_label, recodes, "financial_type", "label", "financial_type_id"
    )
    return with_type.withColumn("financial_type_id", key_number("financial_type_id"))


def classify_transactions(
    transactions: DataFrame, recodes: DataFrame, rules: BankRules
) -> DataFrame:
    """Apply the ignore rules, then classify transactions by purpose."""
    return add_purpose_classification(apply_ignore_rules(transactions, rules), recodes)
