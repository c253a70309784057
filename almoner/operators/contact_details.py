"""Project prepared contacts into CRM name, address and phone records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, lit, posexplode, when

from almoner.functions.columns import alias_columns
from almoner.functions.text import contains_match, is_blank
from almoner.operators.channels import phone_columns
from almoner.operators.contacts import NAME_COLUMNS, crm_identity_columns
from almoner.rules import ContactRules

POSTAL_COLUMNS = ("street_line", "postcode", "city")


def select_contact_names(contacts: DataFrame) -> DataFrame:
    """Select each contact's CRM identity columns, name parts and ``external_id``."""
    return contacts.select(
        *crm_identity_columns(cleaned=True), *NAME_COLUMNS, "external_id"
    )


def select_contact_addresses(contacts: DataFrame) -> DataFrame:
    """Select the addresses of contacts with a non-blank street line, postcode or city."""
    has_address = ~is_blank(concat_ws("", *POSTAL_COLUMNS))
    return contacts.filter(has_address).select("contact_id", *POSTAL_COLUMNS, "country")


def explode_contact_phones(contacts: DataFrame, rules: ContactRules) -> DataFrame:
    """Return one CRM phone record per non-blank ``slot``.

    The phone type is inferred from the number. ``is_primary`` is initialised to 0.
    """
    slots = posexplode(array(*phone_columns(rules))).alias("_index", "phone")
    is_mobile = contains_match("phone", rules.mobile_pattern)
    type_id = when(is_mobile, rules.mobile_phone_type_id).otherwise(
        rules.primary_phone_type_id
    )
    phones = contacts.select("contact_id", slots).filter(~is_blank("phone"))
    return phones.select(
        "contact_id",
        "phone",
        *alias_columns(
            phone_type_id=type_id, is_primary=lit(0), slot=col("_index") + 1
        ),
    )
