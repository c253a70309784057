"""Identify donations in ledger postings and convert them to CRM contributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when, year

from almoner.functions.columns import alias_columns
from almoner.functions.dates import is_after_epoch
from almoner.functions.numbers import key_number
from almoner.functions.text import (
    contains_any,
    text_equals,
    lookup_value,
    is_full_match,
)
from almoner.operators.contacts import with_contact_id
from almoner.operators.recodes import join_recode
from almoner.relational.joins import broadcast_map_join, flag_key_exists
from almoner.relational.rewrite import update_where
from almoner.rules import LedgerRules, Rules
from almoner.schemas import CONTRIBUTION_COLUMN_MAPPING


def is_income(rules: LedgerRules) -> Column:
    """Return whether a posting is on an income account."""
    return col("rekening").startswith(rules.income_prefix)


def is_direct_debit(rules: LedgerRules) -> Column:
    """Return whether a posting is a collected direct debit."""
    return _is_marked_as_direct_debit(rules) & (col("deb_cred") == "C")


def is_reversal() -> Column:
    """Return whether a posting is flagged as a direct debit reversal."""
    return col("storno") == "J"


def exclusion_reason(rules: LedgerRules) -> Column:
    """Return the reason an income posting is not a donation, or null if it is one.

    Memos, cash withdrawals and postings without a journal are always excluded. A purchase counts
    only if its description contains an allowed phrase and no denied phrase.
    """
    is_debit = col("deb_cred").isNull() | text_equals("deb_cred", "D")
    description = coalesce("omschrijv", lit(""))
    phrase_reason = when(
        contains_any(description, rules.denied_phrases), "denied_phrase"
    ).when(~contains_any(description, rules.allowed_phrases), "no_allowed_phrase")
    return (
        when(col("dagboek").isNull(), "no_journal")
        .when(text_equals("dagboek", rules.memo_journal), "memo")
        .when(text_equals("dagboek", rules.cash_journal) & is_debit, "cash_debit")
        .when(text_equals("dagboek", rules.purchase_journal), phrase_reason)
    )


def to_contributions(
    postings: DataFrame, recodes: DataFrame, rules: LedgerRules
) -> DataFrame:
    """Filter postings to donations and map them to the CRM import schema, without a shuffle."""
    return (
        postings.filter(is_income(rules) & exclusion_reason(rules).isNull())
        .transform(classify_payment_instrument, rules)
        .transform(sign_debit_amounts)
        .transform(remap_contribution_contacts, rules)
        .transform(consolidate_ledger_accounts, rules)
        .transform(label_ledger_accounts, recodes)
        .withColumnsRenamed(CONTRIBUTION_COLUMN_MAPPING)
    )


def classify_payment_instrument(postings: DataFrame, rules: LedgerRules) -> DataFrame:
    """Replace the journal with its payment instrument. Unmapped journals are left unchanged."""
    instrument = coalesce(
        when(_is_marked_as_direct_debit(rules), rules.direct_debit_instrument),
        lookup_value("dagboek", rules.payment_instruments),
        "dagboek",
    )
    return postings.withColumn("dagboek", instrument)


def sign_debit_amounts(postings: DataFrame) -> DataFrame:
    """Negate the amount of debit postings that have a three-letter currency code."""
    is_refund = (col("deb_cred") == "D") & is_full_match("currency", "[A-Z]{3}")
    return update_where(postings, is_refund, {"bedrag": -col("bedrag")})


def remap_contribution_contacts(postings: DataFrame, rules: LedgerRules) -> DataFrame:
    """Replace the contact key with its CRM id: a configured override, or else the parsed key."""
    contact_id = coalesce(
        lookup_value("relatienr", rules.contact_remaps), key_number("relatienr")
    )
    return postings.withColumn("relatienr", contact_id)


def consolidate_ledger_accounts(postings: DataFrame, rules: LedgerRules) -> DataFrame:
    """Map retired four-digit accounts to their target accounts in the CRM."""
    account = col("rekening")
    mapped_account = when(~is_full_match(account, "[0-9]{4}"), account)
    for first, last, target in rules.account_folds:
        mapped_account = mapped_account.when(account.between(first, last), target)
    return postings.withColumn("rekening", mapped_account.otherwise(account))


def label_ledger_accounts(postings: DataFrame, recodes: DataFrame) -> DataFrame:
    """Replace accounts with their labels. Unmapped accounts are left unchanged."""
    return join_recode(
        postings, recodes, "account", "rekening", "rekening", otherwise="rekening"
    )


def select_gifts(postings: DataFrame, rules: Rules) -> DataFrame:
    """Select positive income credits with a valid contact id and a known date.

    Adds ``contact_id``, ``gift_date``, ``year``, ``account`` and ``amount``.
    """
    income_credits = postings.filter(
        is_income(rules.ledger)
        & (col("deb_cred") == "C")
        & (col("bedrag") > 0)
        & is_after_epoch("boekdatum")
    )
    gifts = with_contact_id(income_credits).filter(
        col("contact_id") >= rules.contacts.lowest_id
    )
    gift_columns = alias_columns(
        gift_date="boekdatum", account="rekening", amount="bedrag"
    )
    return gifts.select("*", *gift_columns, year("boekdatum").alias("year"))


def select_income_movements(postings: DataFrame, rules: LedgerRules) -> DataFrame:
    """Select dated income postings and split the amount into ``credit`` and ``debit`` columns."""
    side, amount = col("deb_cred"), col("bedrag")
    movements = postings.filter(
        is_income(rules)
        & side.isin("C", "D")
        & amount.isNotNull()
        & is_after_epoch("boekdatum")
    )
    return movements.select(
        "*",
        *alias_columns(
            credit=when(side == "C", amount), debit=when(side == "D", amount)
        ),
    )


def _is_marked_as_direct_debit(rules: LedgerRules) -> Column:
    return (
        (col("dagboek") == rules.direct_debit_journal)
        & (col("betaalwyze") == rules.direct_debit_method)
        & col("bankcode").startswith(rules.direct_debit_bank_code)
    )


def resolve_contribution_ids(
    lines: DataFrame, crm_contacts: DataFrame, financial_types: DataFrame
) -> DataFrame:
    """Resolve ``contact_id`` and ``financial_type_id`` for exported lines.

    Invalid lines get a rejection ``reason``. The raw ``line`` is kept only if it failed to parse.
    """
    lines = lines.withColumnRenamed("contribution_contact_id", "contact_id")
    lines = lines.withColumn("line", when(isnotnull("reason"), col("line")))
    type_ids = financial_types.select(
        alias_columns(financial_type="name", financial_type_id="id")
    )
    with_type = broadcast_map_join(lines, type_ids, "financial_type")
    flagged = flag_key_exists(
        with_type, crm_contacts.select(alias_columns(contact_id="id")), "_exists"
    )
    reason = (
        when(isnull("contact_id"), "no_contact")
        .when(~col("_exists"), "unknown_contact")
        .when(isnull("financial_type_id"), "unknown_type")
        .when(isnull("total_amount"), "no_amount")
    )
    validated = flagged.withColumn("reason", coalesce("reason", reason))
    return validated.select(*lines.columns, "financial_type_id")
