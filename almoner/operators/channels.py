"""Resolve ownership of phone numbers and e-mail addresses and assign them to contact slots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    rtrim,
    when,
)

from almoner.functions.attributes import (
    EMAIL_ATTRIBUTE,
    PHONE_ATTRIBUTE,
    shown_phone_number,
)
from almoner.functions.columns import alias_columns
from almoner.functions.text import (
    normalize_code,
    normalize_text,
    text_equals,
    split_part,
)
from almoner.operators.contacts import filter_key_range
from almoner.relational.joins import lookup_join
from almoner.rules import ContactRules

# Name parts in a channel's slash-delimited remark, in order.
CHANNEL_NAME_PARTS = ("title", "first_name", "particle", "last_name")

# Contact name columns that the legacy system concatenates in the same format.
_PACKED_CONTACT_PARTS = ("title", "initials", "particle", "last_name")


def filter_attributes(
    attributes: DataFrame, kinds: Sequence[str], rules: ContactRules
) -> DataFrame:
    """Select non-generic attributes of the given kinds in the migrated range and rename columns."""
    kind = normalize_code("sleutelcd")
    filtered = attributes.filter((col("generiek") == 0) & kind.isin(*kinds))
    return filter_key_range(filtered, rules).select(
        "contact_id",
        *alias_columns(
            kind=kind,
            slot="volgnummer",
            raw_value="sleutelwrd",
            remark="informatie",
            phone_type="codebalk",
        ),
    )


def parse_channels(
    attributes: DataFrame,
    rules: ContactRules,
    kinds: Sequence[str] = (PHONE_ATTRIBUTE, EMAIL_ATTRIBUTE),
) -> DataFrame:
    """Select phone and e-mail attributes and add ``phone_number`` and ``channel_<name part>``."""
    name_columns = {
        f"channel_{part}": split_part("remark", "/", position)
        for position, part in enumerate(CHANNEL_NAME_PARTS, 1)
    }
    phone_number = when(
        col("kind") == PHONE_ATTRIBUTE, shown_phone_number("raw_value")
    ).otherwise("")
    return filter_attributes(attributes, kinds, rules).withColumns(
        name_columns | {"phone_number": phone_number}
    )


def matches_contact_name(*, skip_null_parts: bool) -> Column:
    """Return whether a channel's name is empty or matches the contact it is joined to.

    Evaluates to null if the outcome depends on a null input, so the channel counts as neither a
    match nor a mismatch.
    """
    contact_name = concat_ws("/", *_PACKED_CONTACT_PARTS)
    if not skip_null_parts:
        contact_name = when(concat(*_PACKED_CONTACT_PARTS).isNotNull(), contact_name)
    remark = normalize_text("remark")
    return (
        remark.isin("", "///")
        | (remark == normalize_text(contact_name))
        | (normalize_text("channel_first_name") == normalize_text("first_name"))
    )


def flag_channel_ownership(
    channels: DataFrame, contacts: DataFrame, rules: ContactRules
) -> DataFrame:
    """Join channels to contacts and add ownership flags. Contact names must not be cleaned yet.

    ``is_owned`` marks channels whose ``value`` is eligible for one of the contact's slots.
    Landlines are shared by the household, so they skip the name check; faxes are not migrated.
    ``is_foreign`` marks e-mail addresses and mobile phones listed under another person's name.
    """
    is_phone = col("kind") == PHONE_ATTRIBUTE
    max_slots = when(is_phone, rules.phone_slots).otherwise(rules.email_slots)
    is_eligible = (
        col("slot").between(1, max_slots)
        & col("raw_value").isNotNull()
        & ~(is_phone & text_equals("phone_type", "FAX"))
    )
    belongs_to_contact = when(
        is_phone,
        text_equals("phone_type", "TEL") | matches_contact_name(skip_null_parts=False),
    ).otherwise(matches_contact_name(skip_null_parts=True))
    is_named = (~is_phone | text_equals("phone_type", "MOB")) & ~rtrim("remark").isin(
        "", "///"
    )
    return lookup_join(channels, contacts, "contact_id", "inner").withColumns(
        {
            "value": when(is_phone, col("phone_number")).otherwise(col("raw_value")),
            "is_owned": is_eligible & belongs_to_contact,
            "is_foreign": is_named & ~matches_contact_name(skip_null_parts=True),
        }
    )


def prune_channel_fields(flagged_channels: DataFrame) -> DataFrame:
    """Keep only owned or foreign channels, nulling detail columns on non-foreign rows.

    This reduces storage: owned channels only need the columns used to populate slots.
    """
    required_columns = ["contact_id", "kind", "slot", "value", "is_owned", "is_foreign"]
    detail_columns = (
        name for name in flagged_channels.columns if name not in required_columns
    )
    filtered = flagged_channels.filter("is_owned OR is_foreign")
    return filtered.selectExpr(
        *required_columns,
        *(f"if(is_foreign, {n}, NULL) AS {n}" for n in detail_columns),
    )


def collect_slot_values(kind: str, num_slots: int) -> Column:
    """Aggregate the values of one kind into an array in slot order, omitting empty slots.

    Duplicate slots resolve to the minimum value. Aggregation state is bounded to one value per
    slot, regardless of how many rows a contact has.
    """
    min_per_slot = (
        F.min(when((col("kind") == kind) & (col("slot") == slot), col("value")))
        for slot in range(1, num_slots + 1)
    )
    return array_compact(array(*min_per_slot))


def phone_columns(rules: ContactRules) -> list[str]:
    """Return the phone slot column names."""
    return [f"phone_{slot}" for slot in range(1, rules.phone_slots + 1)]


def with_channel_slots(
    contacts: DataFrame, flagged_channels: DataFrame, rules: ContactRules
) -> DataFrame:
    """Add comma-separated ``emails`` and phone columns (padded with '') from owned channels."""
    slot_values = (
        flagged_channels.filter("is_owned")
        .groupBy("contact_id")
        .agg(
            collect_slot_values(EMAIL_ATTRIBUTE, rules.email_slots).alias("_emails"),
            collect_slot_values(PHONE_ATTRIBUTE, rules.phone_slots).alias("_phones"),
        )
    )
    phones = {
        name: coalesce(get("_phones", index), lit(""))
        for index, name in enumerate(phone_columns(rules))
    }
    return (
        contacts.join(slot_values, "contact_id", "left")
        .withColumns({"emails": concat_ws(",", "_emails"), **phones})
        .drop("_emails", "_phones")
    )
