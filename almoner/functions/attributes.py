"""Parse and validate the phone numbers and bank accounts packed into legacy attribute values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    ltrim,
    rtrim,
    split,
    substr,
    substring,
    when,
)

from almoner.functions.columns import ColumnOrName
from almoner.functions.text import split_part, is_full_match

# Attribute type codes.
PHONE_ATTRIBUTE = "TN"
EMAIL_ATTRIBUTE = "EA"
BANK_ATTRIBUTE = "IB"

# Layout of the padded values: the separator before the display phone number, and the 1-based
# index of the BIC when a bank attribute is split on spaces.
PHONE_SEPARATOR = " " * 9
BIC_FIELD_INDEX = 18


def shown_phone_number(value: ColumnOrName) -> Column:
    """Extract the display phone number after the raw digits and separator, or '' if missing."""
    return ltrim(split_part(value, PHONE_SEPARATOR, 2))


def extract_iban(value: ColumnOrName) -> Column:
    """Extract the IBAN from the start of a bank attribute, without normalizing it."""
    return split_part(value, " ", 1)


def bic_of(value: ColumnOrName) -> Column:
    """Extract the BIC that follows the padded IBAN, or '' if missing."""
    return split_part(value, " ", BIC_FIELD_INDEX)


def extract_holder(remark: ColumnOrName) -> Column:
    """Extract the right-trimmed account holder from a bank attribute's ``holder;city`` remark."""
    return rtrim(split_part(remark, ";", 1))


def extract_holder_city(remark: ColumnOrName) -> Column:
    """Extract the city from a bank attribute's ``holder;city`` remark."""
    return split_part(remark, ";", 2)


def has_iban_format(iban: ColumnOrName) -> Column:
    """Check for two uppercase letters, two digits and 11 to 30 uppercase letters or digits."""
    return is_full_match(iban, "[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


def has_valid_check_digits(iban: ColumnOrName) -> Column:
    """Check whether a well-formed IBAN passes the ISO 7064 mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        code = F.ascii(char)
        if_digit = remainder * 10 + code - ord("0")
        if_letter = remainder * 100 + code - ord("A") + 10
        return when(code < ord("A"), if_digit).otherwise(if_letter) % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1
