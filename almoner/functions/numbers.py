"""Parse keys and amounts that the legacy systems store as strings, and sum amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, when

from almoner.functions.columns import ColumnOrName, as_column
from almoner.functions.text import is_full_match
from almoner.schemas import MONEY, MONEY_TOTAL


def key_number(text: ColumnOrName) -> Column:
    """Parse a key of 1 to 18 digits, optionally zero-padded, as a bigint, or null if invalid."""
    text = as_column(text)
    return when(is_full_match(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount such as ``-12.50``, returning null for any other format."""
    text = as_column(text)
    return when(
        is_full_match(text, r"-?[0-9]{1,16}(\.[0-9]{1,2})?"), text.try_cast(MONEY)
    )


def total(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in an aggregation, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def array_sum(amounts: ColumnOrName) -> Column:
    """Sum the non-null amounts in an array, returning null if there are none."""
    return aggregate(
        amounts,
        lit(None).cast(MONEY_TOTAL),
        lambda acc, amount: coalesce(acc + amount, acc, amount).cast(MONEY_TOTAL),
    )
