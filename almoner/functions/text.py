"""String normalization, predicates and regex helpers.

The legacy database ignores case and trailing spaces when comparing strings, and the data relies
on that. Predicates return null for null input, which filters and ``when`` treat as false.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
    try_element_at,
    upper,
    when,
)

from almoner.functions.columns import ColumnOrName, as_column

# With this flag, "." excludes only newlines and matches Java's other line terminators.
_UNIX_LINES_FLAG = "(?d)"


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize legacy text for comparison: lowercase it and strip trailing spaces."""
    return lower(rtrim(text))


def normalize_literal(text: str) -> str:
    """Normalize a Python string from the rules in the same way as :func:`normalize_text`."""
    return text.rstrip(" ").lower()


def normalize_code(text: ColumnOrName) -> Column:
    """Normalize a legacy code for display: uppercase it and strip trailing spaces."""
    return upper(rtrim(text))


def text_equals(text: ColumnOrName, value: str) -> Column:
    """Check whether the text equals ``value``, ignoring case and trailing spaces."""
    return normalize_text(text) == normalize_literal(value)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return rtrim(text) == ""


def contains_any(text: ColumnOrName, phrases: Sequence[str]) -> Column:
    """Check whether the text contains any of the literal phrases, ignoring case."""
    if not phrases:
        return lit(False)
    if len(phrases) == 1:
        return lower(text).contains(phrases[0].lower())
    return lower(text).rlike("|".join(re.escape(phrase.lower()) for phrase in phrases))


def split_part(text: ColumnOrName, separator: str, position: int) -> Column:
    """Split on a literal separator and return the part at 1-based ``position``, or '' if absent."""
    if position == 1:
        return substring_index(text, separator, 1)
    return F.split_part(text, lit(separator), lit(position))


def concat_non_blank(*texts: ColumnOrName) -> Column:
    """Concatenate the strings with spaces, skipping null and blank values."""
    return concat_ws(" ", *(when(~is_blank(text), as_column(text)) for text in texts))


def lookup_value(key: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up the key in a small mapping from the rules, returning null if it is missing."""
    if not mapping:
        return lit(None)
    map_literal = create_map(
        *(lit(item) for entry in mapping.items() for item in entry)
    )
    return try_element_at(map_literal, key)


def contains_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the regex matches anywhere in the text."""
    return as_column(text).rlike(_UNIX_LINES_FLAG + pattern)


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the regex matches the entire text."""
    return contains_match(text, rf"\A(?:{pattern})\z")


def extract_first_match(text: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 of the first regex match, or null if there is no match or it is empty."""
    return nullif(regexp_extract(text, _UNIX_LINES_FLAG + pattern, 1), lit(""))


def remove_matches(text: ColumnOrName, pattern: str) -> Column:
    """Remove all regex matches from the text."""
    return regexp_replace(text, _UNIX_LINES_FLAG + pattern, "")
