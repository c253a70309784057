"""Time-zone-independent helpers for legacy dates, due periods and bank timestamps."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_date, month, when, year

from almoner.functions.columns import ColumnOrName, as_column
from almoner.functions.text import is_full_match

# Sentinel value that the legacy system stores for an unknown date.
UNKNOWN_DATE = "1970-01-01"


def date_literal(iso_date: str) -> Column:
    """Build a date literal from an ISO date string."""
    return lit(datetime.date.fromisoformat(iso_date).isoformat()).cast("date")


def is_known_date(date: ColumnOrName) -> Column:
    """Check whether the date differs from the ``UNKNOWN_DATE`` sentinel."""
    return as_column(date) != date_literal(UNKNOWN_DATE)


def is_after_epoch(date: ColumnOrName) -> Column:
    """Check whether the date is after the ``UNKNOWN_DATE`` sentinel, as real event dates are."""
    return as_column(date) > date_literal(UNKNOWN_DATE)


def in_years(date: ColumnOrName, start_year: int, end_year: int) -> Column:
    """Check whether the date is in the inclusive year range, allowing predicate pushdown."""
    return as_column(date).between(
        date_literal(f"{start_year}-01-01"), date_literal(f"{end_year}-12-31")
    )


def replace_sentinel_date(date: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Replace the ``UNKNOWN_DATE`` sentinel with ``fallback``, preserving nulls."""
    date = as_column(date)
    return when(~is_known_date(date), as_column(fallback)).otherwise(date)


def period_to_due_date(period: ColumnOrName, day: int) -> Column:
    """Convert a YYMM period to a date on ``day`` in year 20YY, or null if the period is invalid."""
    yymm = as_column(period).try_cast("int")
    return when(
        is_full_match(period, "[0-9]{2}(0[1-9]|1[0-2])"),
        make_date(2000 + (yymm / 100).cast("int"), yymm % 100, lit(day)),
    )


def to_month_index(date: ColumnOrName) -> Column:
    """Convert a date to a sequential month index for month arithmetic and comparison."""
    return year(date).cast("bigint") * 12 + month(date) - 1


def month_index_to_date(month_index: ColumnOrName, day: int) -> Column:
    """Convert an index from :func:`to_month_index` to the date on ``day`` of that month."""
    month_index = as_column(month_index)
    return make_date(
        (month_index / 12).cast("int"), (month_index % 12 + 1).cast("int"), lit(day)
    )


def parse_local_time(text: ColumnOrName) -> Column:
    """Parse a strict ``YYYY-MM-DDTHH:MM:SS`` string as ``timestamp_ntz``, or null if invalid."""
    text = as_column(text)
    pattern = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    return when(is_full_match(text, pattern), text.try_cast("timestamp_ntz"))
