"""Identify the payer of a bank mutation (transaction) that does not quote a contact id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    replace,
    struct,
    substring_index,
    trim,
    upper,
    when,
    zeroifnull,
)

from almoner.functions.attributes import extract_holder, extract_iban
from almoner.functions.columns import ColumnOrName, alias_columns
from almoner.functions.text import extract_first_match, remove_matches
from almoner.models.logistic import build_feature_vector, fit_scorer
from almoner.operators.bank_accounts import get_bank_attributes
from almoner.operators.bank_feed import deduplicate_mutations
from almoner.relational.joins import lookup_join, flag_key_exists
from almoner.relational.ranking import first_per_key, top_k_per_group
from almoner.relational.rewrite import union_by_name
from almoner.rules import DEFAULT_RULES, Rules
from almoner.sources.scratch import materialize
from almoner.sources.tables import read_table

MATCH_KEYS = ("account", "name", "surname")

# Sources that link a match key to a contact: master data, and labelled payments with the same key.
EVIDENCE_SOURCES = ("records", "payments")

# Account numbers (case-insensitive) and BICs as formatted by payers' banks, and name stopwords.
_ACCOUNT_PATTERN = r"\b([A-Za-z]{2}[0-9]{2}[A-Za-z0-9]{8,30})\b"
_ACCOUNT_AND_BIC_PATTERN = (
    rf"{_ACCOUNT_PATTERN}( [A-Z]{{6}}[A-Z0-9]{{2}}([A-Z0-9]{{3}})?\b)?"
)
_STOPWORD_PATTERN = r" (nonref|e o|gift|factuur|dhr|mw|fam)(?= )"


def learn_payer_match(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    hold_out_every: int = 5,
) -> DataFrame:
    """Predict a contact for every mutation, without using its payment reference as a feature.

    Each mutation has three match keys: account, name and surname. For each key, the master data and
    the other labelled payments each vote for the contact it most often co-occurs with. A logistic
    regression, trained on the mutations that quote a contact id, weights these votes. Such mutations
    are scored but excluded from training if their id is divisible by ``hold_out_every``.
    """
    contacts = read_table(spark, data_dir, "crm_contacts")
    mutations = read_table(spark, data_dir, "bank_mutations")
    payments = materialize(
        _prepare_payments(mutations, contacts, rules, hold_out_every), "payments"
    )
    attributes = read_table(spark, data_dir, "relation_attributes")

    cooccurrences = materialize(
        _count_cooccurrences(payments, contacts, attributes), "sightings"
    )
    candidates = materialize(
        _build_candidate_features(_compute_votes(payments, cooccurrences)), "candidates"
    )
    scorer = fit_scorer(candidates.dropna(subset="is_right"), "is_right")
    scored = scorer.score(candidates, "confidence").drop("features", "is_right")
    best_matches = first_per_key(
        scored, ["mutation_id"], [desc("confidence"), "predicted_id"]
    )
    return payments.select("mutation_id", "quoted_id", "held_out").join(
        best_matches, "mutation_id", "left"
    )


def _prepare_payments(
    mutations: DataFrame, contacts: DataFrame, rules: Rules, hold_out_every: int
) -> DataFrame:
    """Return each mutation with its match keys, and a ``label`` if it is in the training set."""
    pattern = rules.bank.contact_pattern
    parsed = deduplicate_mutations(mutations).select(
        "mutation_id",
        extract_first_match("omschrijving", pattern).try_cast("bigint").alias("id"),
        remove_matches("omschrijving", pattern).alias("text"),
    )
    quoted_id = when(col("is_contact"), col("id"))
    held_out = col("is_contact") & (col("mutation_id") % hold_out_every == 0)
    return flag_key_exists(parsed, contacts.select("id"), "is_contact").select(
        "mutation_id",
        *alias_columns(
            quoted_id=quoted_id, held_out=held_out, label=when(~held_out, quoted_id)
        ),
        *_build_match_keys(
            extract_first_match("text", _ACCOUNT_PATTERN),
            remove_matches("text", _ACCOUNT_AND_BIC_PATTERN),
        ),
    )


def _build_match_keys(account: Column, name: ColumnOrName) -> list[Column]:
    """Build the normalized match key columns.

    Non-letters and stopwords are removed from names, because banks drop periods and add titles.
    """
    letters_only = regexp_replace(
        concat(lit(" "), lower(name), lit(" ")), r"\P{L}+", " "
    )
    normalized_name = trim(remove_matches(letters_only, _STOPWORD_PATTERN))
    return alias_columns(
        account=upper(account),
        name=replace(normalized_name, lit(" ")),
        surname=substring_index(normalized_name, " ", -1),
    )


def _unpivot_match_keys(rows: DataFrame, *keep: str) -> DataFrame:
    return rows.unpivot(list(keep), list(MATCH_KEYS), "clue", "value").filter(
        col("value") != ""
    )


def _count_cooccurrences(
    payments: DataFrame, contacts: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Count how often each match key value occurs with each contact, per evidence source."""
    accounts = get_bank_attributes(attributes).withColumnRenamed("contact_id", "id")
    accounts = lookup_join(accounts, contacts.select("id"), "id", "left_semi")
    records = union_by_name(
        accounts.select(
            "id",
            *_build_match_keys(extract_iban("raw_value"), extract_holder("remark")),
        ),
        contacts.select("id", *_build_match_keys(lit(""), "display_name")),
    )
    labelled = payments.dropna(subset="label").select(
        col("label").alias("id"), *MATCH_KEYS
    )
    observations = union_by_name(
        records.withColumn("witness", lit("records")),
        labelled.withColumn("witness", lit("payments")),
    )
    match_keys = _unpivot_match_keys(observations, "witness", "id")
    return match_keys.groupBy("witness", "clue", "value", "id").count()


def _compute_votes(payments: DataFrame, cooccurrences: DataFrame) -> DataFrame:
    """Return the top contact, its ``count`` and the ``total`` per payment, match key and source.

    Counts are leave-one-out to prevent target leakage: a labelled payment is excluded from its own
    counts, since new payments have no label. This can only change the result by demoting the top
    contact, so keeping the top two contacts per key is sufficient.
    """
    group_cols = ["witness", "clue", "value"]
    top_two_aggs = {
        f"{field}_{rank}": F.max(when(col("rank") == rank, col(field)))
        for rank in (1, 2)
        for field in ("id", "count")
    }
    top_contacts = (
        top_k_per_group(cooccurrences, group_cols, [desc("count"), "id"], 2)
        .groupBy(group_cols)
        .agg(*alias_columns(**top_two_aggs))
        .join(
            cooccurrences.groupBy(group_cols).agg(F.sum("count").alias("total")),
            group_cols,
        )
    )
    own_label = when(col("witness") == "payments", col("label"))

    def leave_one_out_vote(rank: int) -> Column:
        contact_id = col(f"id_{rank}")
        count = zeroifnull(f"count_{rank}") - when(
            own_label == contact_id, 1
        ).otherwise(0)
        return struct(alias_columns(order=-count, id=contact_id, count=count))

    match_keys = _unpivot_match_keys(payments, "mutation_id", "label")
    return (
        lookup_join(match_keys, top_contacts, ["clue", "value"], "inner")
        .withColumn("total", col("total") - own_label.isNotNull().cast("int"))
        .select("*", inline(array(least(leave_one_out_vote(1), leave_one_out_vote(2)))))
        .filter(col("count") > 0)
    )


def _build_candidate_features(votes: DataFrame) -> DataFrame:
    """Build raw and support-weighted vote share features per payment and candidate contact."""
    features = []
    for source in EVIDENCE_SOURCES:
        for match_key in MATCH_KEYS:
            is_vote = (col("witness") == source) & (col("clue") == match_key)
            share = F.max(when(is_vote, col("count") / col("total")))
            count = F.max(when(is_vote, col("count")))
            features += [share, share * count / (count + 1)]
    return votes.groupBy("mutation_id", col("id").alias("predicted_id")).agg(
        *alias_columns(
            is_right=F.max(col("id") == col("label")),
            features=build_feature_vector(features),
        )
    )
