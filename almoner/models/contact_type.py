"""Classify contacts as organisations or individuals based on their names."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    lower,
    right,
    size,
    transform,
    trim,
)

from almoner.functions.names import tokenize_words
from almoner.functions.text import split_part
from almoner.models.logistic import fit_scorer
from almoner.operators.contacts import in_segment
from almoner.plans.inputs import read_contacts
from almoner.rules import DEFAULT_RULES, Rules
from almoner.sources.scratch import materialize

NAME_FIELDS = ("title", "initials", "particle", "last_name", "first_name", "attention")


def learn_contact_type(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    hold_out_every: int = 5,
) -> DataFrame:
    """Predict the probability that each contact is an organisation, using only its name.

    A prediction that contradicts ``is_org`` suggests a missing or incorrect organisation code.
    Contacts whose id is divisible by ``hold_out_every`` are scored but excluded from training.
    """
    contacts = read_contacts(spark, data_dir, rules).select(
        "contact_id",
        (col("contact_id") % hold_out_every == 0).alias("held_out"),
        in_segment("organisation", rules.contacts).alias("is_org"),
        concat(*map(_extract_name_features, NAME_FIELDS)).alias("traits"),
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=1 << 16, binary=True
    )
    contacts = materialize(
        hashing_tf.transform(contacts).drop("traits"), "name-features"
    )
    scorer = fit_scorer(contacts.filter(~col("held_out")), "is_org", standardize=False)
    return scorer.score(contacts, "org_probability").drop("features")


def _extract_name_features(field: str) -> Column:
    """Extract a name field's words, first word, four-character suffix and word count as features."""
    text = lower(trim(coalesce(field, lit(""))))
    shape_features = {
        "start": split_part(text, " ", 1),
        "ending": right(text, lit(4)),
        "words": size(tokenize_words(field)).cast("string"),
    }
    shape_terms = array(
        *(concat(lit(f"{name}="), value) for name, value in shape_features.items())
    )
    return transform(
        concat(tokenize_words(field), shape_terms),
        lambda term: concat(lit(field), term),
    )
