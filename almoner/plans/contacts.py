"""Contact transformation steps exposed as standalone jobs for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from almoner.functions.attributes import PHONE_ATTRIBUTE
from almoner.operators.bank_accounts import with_bank_slots
from almoner.operators.channels import (
    CHANNEL_NAME_PARTS,
    flag_channel_ownership,
    parse_channels,
    phone_columns,
    with_channel_slots,
)
from almoner.operators.contacts import (
    ADDRESS_COLUMNS,
    NAME_COLUMNS,
    blank_flagged_addresses,
    clean_names,
    explode_segments,
    with_country,
)
from almoner.operators.extra_contacts import find_extra_contacts
from almoner.operators.households import household_links
from almoner.operators.recodes import with_editor_id
from almoner.plans.inputs import read_contacts
from almoner.rules import DEFAULT_RULES, Rules
from almoner.sources.tables import read_table


def project_base_contacts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select the contacts to migrate, with their keys, dates and last editor in CRM format."""
    contacts = read_contacts(spark, data_dir, rules)
    return with_editor_id(
        contacts, read_table(spark, data_dir, "recodes"), rules.contacts
    ).select(
        "contact_id",
        col("contact_id").alias("external_id"),
        "origin",
        "attention",
        "info_line",
        "codes",
        "created_date",
        "modified_date",
        "modified_by",
    )


def resolve_contact_countries(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each contact's country name from the code book alongside its current name."""
    resolved = with_country(
        read_contacts(spark, data_dir, rules),
        read_table(spark, data_dir, "code_book"),
        read_table(spark, data_dir, "recodes"),
        rules.contacts,
    )
    return resolved.select("contact_id", "book_name", "country")


def clean_street_addresses(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each contact's street address, blanked for contacts that opted out of mail."""
    contacts = blank_flagged_addresses(
        read_contacts(spark, data_dir, rules), rules.contacts
    )
    return contacts.select("contact_id", *ADDRESS_COLUMNS)


def clean_contact_names(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean first names, initials and titles, and build organisation names."""
    contacts = clean_names(read_contacts(spark, data_dir, rules), rules.contacts)
    return contacts.select("contact_id", "type", *NAME_COLUMNS)


def select_contacts_by_codes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the contacts in each of the segments that the rules define on the code field."""
    contacts = read_contacts(spark, data_dir, rules)
    return explode_segments(contacts, rules.contacts.segments).select(
        "segment", "contact_id"
    )


def parse_contact_channels(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse the phone number and embedded name from each phone and e-mail attribute."""
    channels = parse_channels(
        read_table(spark, data_dir, "relation_attributes"), rules.contacts
    )
    name_columns = (col(f"channel_{part}").alias(part) for part in CHANNEL_NAME_PARTS)
    return channels.select(
        "contact_id", "kind", "slot", "raw_value", *name_columns, "phone_number"
    )


def contact_phone_slots(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot each contact's own phone numbers into one column each, in slot order."""
    attributes = read_table(spark, data_dir, "relation_attributes")
    contacts = read_contacts(spark, data_dir, rules)
    phones = parse_channels(attributes, rules.contacts, [PHONE_ATTRIBUTE])
    phones = flag_channel_ownership(phones, contacts, rules.contacts)
    contacts_with_slots = with_channel_slots(contacts, phones, rules.contacts)
    return contacts_with_slots.select("contact_id", *phone_columns(rules.contacts))


def contact_bank_slots(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot each contact's bank accounts into IBAN, BIC, holder and city columns per slot."""
    contacts = read_contacts(spark, data_dir, rules).select("contact_id")
    attributes = read_table(spark, data_dir, "relation_attributes")
    return with_bank_slots(contacts, attributes, rules.contacts)


def link_household_heads(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Link each member to its head of household and count the heads at the same address."""
    links = household_links(read_contacts(spark, data_dir, rules), rules.contacts)
    return links.withColumn("origin", lit(rules.contacts.extra_origin))


def derive_extra_contacts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Create a contact with a new ID for each e-mail or mobile number in another person's name."""
    parents = read_contacts(spark, data_dir, rules).select(
        "contact_id", "codes", *NAME_COLUMNS
    )
    channels = parse_channels(
        read_table(spark, data_dir, "relation_attributes"), rules.contacts
    )
    channels = flag_channel_ownership(channels, parents, rules.contacts)
    return find_extra_contacts(parents, channels, rules.contacts).select(
        "contact_id", "parent_id", "kind", *CHANNEL_NAME_PARTS, "raw_value", "codes"
    )
