"""Predict the income account of a gift from its description."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    lit,
    struct,
)

from almoner.functions.columns import alias_columns
from almoner.functions.dates import date_literal
from almoner.functions.names import tokenize_words
from almoner.plans.inputs import read_gifts
from almoner.relational.joins import lookup_join
from almoner.relational.ranking import first_per_key
from almoner.rules import DEFAULT_RULES, Rules

# Pseudocount of occurrences on other accounts, which lowers the reliability of rare words.
_SMOOTHING = 5


def learn_gift_account(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, year: int = 2017
) -> DataFrame:
    """Train on gifts before ``year`` and predict the account of every gift from ``year`` onwards.

    The model is a decision list (Yarowsky, 1994): each word maps to its most frequent account, and
    the most reliable word in a description determines the prediction. The model is count-based, so
    it is deterministic and is an ordinary DataFrame that scales to any number of words and accounts.
    """
    gifts = read_gifts(spark, data_dir, rules)
    gifts = gifts.withColumn("text", coalesce("omschrijv", lit("")))
    is_new = col("gift_date") >= date_literal(f"{year}-01-01")
    new_gifts = gifts.filter(is_new).select(
        "document", "doc_regel", "omschrijv", "account", "text"
    )
    predictions = predict_accounts(new_gifts, fit_decision_list(gifts.filter(~is_new)))
    return lookup_join(new_gifts, predictions, "text").drop("text")


def fit_decision_list(train_df: DataFrame) -> DataFrame:
    """Return ``(word, predicted_account, reliability)`` for each word in ``train_df(text, account)``."""
    text_counts = train_df.groupBy("text", "account").count()
    word_counts = (
        _explode_words(text_counts)
        .groupBy("word", "account")
        .agg(F.sum("count").alias("count"))
    )
    top_account = F.min(struct(-col("count"), "account"))["account"]
    reliability = F.max("count") / (F.sum("count") + _SMOOTHING)
    return word_counts.groupBy("word").agg(
        *alias_columns(predicted_account=top_account, reliability=reliability)
    )


def predict_accounts(gifts: DataFrame, decision_list: DataFrame) -> DataFrame:
    """Return the ``predicted_account`` for each distinct ``text``."""
    words = _explode_words(gifts.select("text").distinct())
    matches = lookup_join(words, decision_list, "word", "inner")
    best_matches = first_per_key(matches, ["text"], [desc("reliability"), "word"])
    return best_matches.select("text", "predicted_account")


def _explode_words(texts: DataFrame) -> DataFrame:
    """Explode each text into its distinct words, plus an empty string that acts as the default rule."""
    return texts.withColumn(
        "word", explode(array_distinct(array_append(tokenize_words("text"), "")))
    )
