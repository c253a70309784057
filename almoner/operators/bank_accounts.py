"""Parse legacy bank attributes into per-contact slot columns and CRM bank account records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from almoner.functions.attributes import (
    BANK_ATTRIBUTE,
    bic_of,
    extract_holder_city,
    extract_holder,
    extract_iban,
)
from almoner.functions.columns import alias_columns
from almoner.functions.text import text_equals
from almoner.operators.channels import filter_attributes
from almoner.operators.contacts import with_contact_id
from almoner.rules import ContactRules

_SLOT_FIELDS = ("iban", "bic", "holder", "bank_city")


def get_bank_attributes(attributes: DataFrame) -> DataFrame:
    """Return all bank attributes, migrated or not, as ``(contact_id, slot, raw_value, remark)``."""
    return with_contact_id(
        attributes.filter(text_equals("sleutelcd", BANK_ATTRIBUTE))
    ).select(
        "contact_id",
        *alias_columns(slot="volgnummer", raw_value="sleutelwrd", remark="informatie"),
    )


def get_slotted_bank_attributes(
    attributes: DataFrame, rules: ContactRules
) -> DataFrame:
    """Return the in-scope bank attributes with a valid slot number and a non-null value."""
    return filter_attributes(attributes, [BANK_ATTRIBUTE], rules).filter(
        col("slot").between(1, rules.bank_slots) & col("raw_value").isNotNull()
    )


def get_bank_slot_columns(rules: ContactRules) -> list[str]:
    """Return the bank slot column names."""
    return [f"{name}_{slot}" for slot in _slot_numbers(rules) for name in _SLOT_FIELDS]


def with_bank_slots(
    contacts: DataFrame, attributes: DataFrame, rules: ContactRules
) -> DataFrame:
    """Add IBAN, BIC, holder and city columns for each slot.

    Missing slots stay null. Duplicate slots resolve to the minimum value.
    """
    entry = struct("raw_value", isnull("remark").alias("lacks_remark"), "remark")
    min_per_slot = (
        F.min(when(col("slot") == n, entry)).alias(f"_{n}")
        for n in _slot_numbers(rules)
    )
    slots = (
        get_slotted_bank_attributes(attributes, rules)
        .groupBy("contact_id")
        .agg(*min_per_slot)
    )

    fields = []
    for slot in _slot_numbers(rules):
        value = col(f"_{slot}.raw_value")
        remark = col(f"_{slot}.remark")
        fields += [
            extract_iban(value),
            bic_of(value),
            extract_holder(remark),
            extract_holder_city(remark),
        ]
    pivoted = slots.select(
        "contact_id", *alias_columns(**dict(zip(get_bank_slot_columns(rules), fields)))
    )
    return contacts.join(pivoted, "contact_id", "left")


def unpivot_bank_slots(contacts: DataFrame, rules: ContactRules) -> DataFrame:
    """Return one CRM account per slot that has an IBAN, with the IBAN as ``reference``.

    The account id is ``contact_id * 10 + slot``.
    """
    slots = (
        struct(alias_columns(slot=lit(slot), iban=f"iban_{slot}", bic=f"bic_{slot}"))
        for slot in _slot_numbers(rules)
    )
    accounts = contacts.select(
        "contact_id", "created_date", "modified_date", inline(array(*slots))
    ).filter(col("iban") != "")
    bic = struct(nullif("bic", lit("")).alias("BIC"))
    return accounts.select(
        (col("contact_id") * 10 + col("slot")).alias("id"),
        "contact_id",
        "created_date",
        "modified_date",
        *alias_columns(
            data_raw=lit("{}"),
            data_parsed=to_json(bic, {"ignoreNullFields": "true"}),
            reference="iban",
            reference_type_id=lit(rules.iban_reference_type_id),
        ),
    )


def _slot_numbers(rules: ContactRules) -> range:
    return range(1, rules.bank_slots + 1)
