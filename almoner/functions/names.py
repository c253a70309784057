"""Format and normalize contact names and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

from almoner.functions.columns import ColumnOrName
from almoner.functions.text import concat_non_blank, remove_matches


def format_street_line(street: ColumnOrName, house_number: ColumnOrName) -> Column:
    """Join street, number and suffix with spaces: ``Laan`` and ``12-a`` become ``Laan 12 a``.

    The suffix starts at the first non-digit character. It is stripped of leading and trailing
    slashes, then of leading and trailing hyphens. Nothing else is trimmed.
    """
    digits = regexp_extract(house_number, r"\A[0-9]*", 0)
    raw_suffix = ltrim(house_number, lit("0123456789"))
    suffix = when(raw_suffix != "", btrim(btrim(raw_suffix, lit("/")), lit("-")))
    return concat_ws(" ", street, digits, suffix)


def display_name(
    initials: ColumnOrName, particle: ColumnOrName, surname: ColumnOrName
) -> Column:
    """Build the CRM display name by joining the trimmed, non-blank name parts with spaces."""
    return concat_non_blank(trim(initials), trim(particle), trim(surname))


def normalize_compact(text: ColumnOrName) -> Column:
    """Lowercase the text and remove spaces, dots, hyphens and slashes. Null becomes ''."""
    return remove_matches(lower(coalesce(text, lit(""))), "[ ./-]")


def normalize_alphanumeric(text: ColumnOrName) -> Column:
    """Lowercase the text and join its runs of a-z and 0-9 with single spaces."""
    return trim(regexp_replace(lower(text), "[^a-z0-9]+", " "))


def tokenize_words(text: ColumnOrName) -> Column:
    """Split the text into lowercase words in any Unicode script. Null becomes an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)
