"""Input readers shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.operators.contacts import select_migratable_contacts
from almoner.operators.ledger import select_gifts
from almoner.rules import Rules
from almoner.sources.tables import read_table


def read_contacts(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Read the contacts to migrate, without cleaning them."""
    return select_migratable_contacts(
        read_table(spark, data_dir, "relations"), rules.contacts
    )


def read_gifts(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Read the gifts from the ledger postings."""
    return select_gifts(read_table(spark, data_dir, "postings"), rules)
