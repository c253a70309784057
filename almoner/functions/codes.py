"""Match and split a contact's packed code field of concatenated three-character flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from almoner.functions.columns import ColumnOrName
from almoner.functions.text import contains_any
from almoner.rules import CodeRule

CODE_WIDTH = 3


def matches_code_rule(codes: ColumnOrName, rule: CodeRule) -> Column:
    """Check whether the code field matches the rule, treating null as no codes.

    As in the legacy system, this is a case-insensitive substring match, so a code also matches
    across the boundary between two adjacent codes.
    """
    codes = coalesce(codes, lit(""))
    condition = ~contains_any(codes, rule.none_of)
    if rule.any_of:
        condition = contains_any(codes, rule.any_of) & condition
    for code in rule.all_of:
        condition = contains_any(codes, [code]) & condition
    return condition


def split_codes(codes: ColumnOrName) -> Column:
    """Split the field left to right into an array of fixed-width codes. The last may be shorter."""
    return regexp_extract_all(codes, lit(f"(?s).{{1,{CODE_WIDTH}}}"), 0)
