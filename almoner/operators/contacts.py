"""Select legacy contacts and clean their names and addresses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    rtrim,
    substring,
    trim,
    when,
)

from almoner.functions.codes import matches_code_rule
from almoner.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    alias_columns,
)
from almoner.functions.dates import replace_sentinel_date
from almoner.functions.names import display_name, format_street_line
from almoner.functions.numbers import key_number
from almoner.functions.text import (
    normalize_text,
    normalize_literal,
    is_blank,
    text_equals,
    concat_non_blank,
    lookup_value,
)
from almoner.operators.recodes import get_editor_ids, join_code_book, join_recode
from almoner.relational.joins import broadcast_map_join, flag_key_exists
from almoner.relational.keys import find_duplicate_keys, filter_unique_keys
from almoner.relational.rewrite import find_new_rows, update_where
from almoner.rules import CodeRule, ContactRules

NAME_COLUMNS = ("title", "initials", "particle", "last_name", "first_name")
ADDRESS_COLUMNS = ("street_line", "street", "house_number", "postcode", "city")


def in_id_range(contact_id: ColumnOrName, rules: ContactRules) -> Column:
    """Return whether the id is in the migrated range."""
    return as_column(contact_id).between(rules.lowest_id, rules.highest_id)


def with_contact_id(df: DataFrame) -> DataFrame:
    """Add a numeric ``contact_id``, parsed from ``relatienr``, to any legacy table."""
    return df.withColumn("contact_id", evaluate_once(key_number("relatienr")))


def filter_key_range(df: DataFrame, rules: ContactRules) -> DataFrame:
    """Add ``contact_id`` to a legacy table and keep the rows in the migrated range."""
    return with_contact_id(df).filter(in_id_range("contact_id", rules))


def invalid_key_reason(key: ColumnOrName) -> Column:
    """Classify an invalid legacy key as null_key, empty_key or malformed_key; null if valid."""
    return (
        when(isnull(key), "null_key")
        .when(is_blank(key), "empty_key")
        .when(key_number(key).isNull(), "malformed_key")
    )


def select_migratable_contacts(relations: DataFrame, rules: ContactRules) -> DataFrame:
    """Return the contacts to migrate, with English column names and uncleaned values.

    A relation qualifies if its id is unique and in the migrated range.
    """
    unique_relations = filter_unique_keys(
        filter_key_range(relations, rules), "contact_id"
    )
    return project_contact_schema(unique_relations, rules)


def select_rejected_relations(relations: DataFrame) -> DataFrame:
    """Return relations with a missing, malformed or duplicate key, and the rejection ``reason``."""
    with_ids = with_contact_id(relations)
    flagged = flag_key_exists(
        with_ids, find_duplicate_keys(with_ids, "contact_id"), "is_repeated"
    )
    rejected = flagged.filter(col("contact_id").isNull() | col("is_repeated"))
    reason = coalesce(invalid_key_reason("relatienr"), lit("repeated_key"))
    return rejected.select(*relations.columns, reason.alias("reason"))


def project_contact_schema(relations: DataFrame, rules: ContactRules) -> DataFrame:
    """Rename the legacy columns, build the street line and fill in unknown modified dates."""
    return relations.select(
        "contact_id",
        *alias_columns(
            source=lit("legacy"),
            origin=lit(rules.origin),
            title="tit",
            initials="na2",
            particle="hisn",
            last_name="na1",
            attention="tav",
            first_name="voornaam",
            info_line="inforegel",
            street_line=format_street_line("ad1", "huisnr"),
            street="ad1",
            house_number="huisnr",
            postcode="pos",
            city="pla",
            country_code="lan",
            codes="cod",
            created_date="bdat",
            modified_date=replace_sentinel_date("mutd", "bdat"),
            entered_modified_date="mutd",
            editor_code="opc",
        ),
    )


def with_country(
    contacts: DataFrame, code_book: DataFrame, recodes: DataFrame, rules: ContactRules
) -> DataFrame:
    """Add the country's ``book_name`` from the code book and its current name as ``country``."""
    with_book_name = join_code_book(
        contacts, code_book, rules.country_list, "country_code", "book_name"
    )
    return join_recode(
        with_book_name,
        recodes,
        "country",
        "book_name",
        "country",
        otherwise="book_name",
    )


def in_segment(name: str, rules: ContactRules) -> Column:
    """Return whether a contact's codes match the named segment's rule."""
    return matches_code_rule("codes", rules.segments[name])


def explode_segments(
    contacts: DataFrame, segments: Mapping[str, CodeRule]
) -> DataFrame:
    """Return one row per contact and matching ``segment``, in a single pass over the contacts."""
    matches = (
        when(matches_code_rule("codes", rule), name) for name, rule in segments.items()
    )
    segment_names = array(*matches).cast("array<string>")
    return contacts.withColumn("segment", explode(segment_names)).dropna(
        subset="segment"
    )


def clean_names(contacts: DataFrame, rules: ContactRules) -> DataFrame:
    """Apply all name cleaning steps. Order matters: organisation names use the cleaned parts."""
    is_marker = text_equals("first_name", rules.not_a_head_marker)
    return (
        update_where(contacts, is_marker, {"first_name": ""})
        .transform(repair_initials)
        .transform(normalize_titles, rules)
        .transform(classify_contact_type, rules)
        .transform(compose_org_names)
        .transform(suffix_role_names, rules)
    )


def repair_initials(contacts: DataFrame) -> DataFrame:
    """Move a first name entered in ``initials`` to a blank ``first_name`` and keep its initial."""
    initials = col("initials")
    is_first_name_missing = col("first_name").isNull() | is_blank("first_name")
    looks_like_name = ~initials.contains(".") & ~rtrim(initials).isin("", "---")
    updates = {
        "first_name": initials,
        "initials": concat(substring(initials, 1, 1), lit(".")),
    }
    return update_where(contacts, is_first_name_missing & looks_like_name, updates)


def normalize_titles(contacts: DataFrame, rules: ContactRules) -> DataFrame:
    """Map legacy titles to their CRM equivalents, matching on the whole value."""
    title_map = {normalize_literal(old): new for old, new in rules.titles.items()}
    return contacts.withColumn(
        "title", coalesce(lookup_value(normalize_text("title"), title_map), "title")
    )


def classify_contact_type(contacts: DataFrame, rules: ContactRules) -> DataFrame:
    """Add ``type`` (org or person). Extra contacts inherit their parent's codes, hence its type."""
    is_org = in_segment("organisation", rules)
    return contacts.withColumn("type", when(is_org, "org").otherwise("person"))


def compose_org_names(contacts: DataFrame) -> DataFrame:
    """Concatenate organisation names split across the person name fields into ``last_name``."""
    org_name = concat_non_blank("title", "initials", "particle", "last_name")
    return update_where(contacts, col("type") == "org", {"last_name": org_name})


def suffix_role_names(contacts: DataFrame, rules: ContactRules) -> DataFrame:
    """Append a contact's church role, in parentheses, to ``last_name``."""
    suffixes = (
        when(in_segment(role, rules), f" ({role})") for role in rules.role_segments
    )
    return contacts.withColumn(
        "last_name", concat("last_name", coalesce(*suffixes, lit("")))
    )


def blank_flagged_addresses(contacts: DataFrame, rules: ContactRules) -> DataFrame:
    """Clear the address fields, except the country, of contacts that opted out of mail."""
    updates = {name: "" for name in ADDRESS_COLUMNS if name in contacts.columns}
    return update_where(contacts, in_segment("no_mail", rules), updates)


def build_editor_contacts(
    recodes: DataFrame, names: DataFrame | None, existing_ids: DataFrame
) -> DataFrame:
    """Build a contact for each legacy user so that the change log can reference it.

    Users already in ``existing_ids(contact_id)`` are skipped. Users without an entry in ``names``
    get a contact with no name.
    """
    editors = find_new_rows(existing_ids, get_editor_ids(recodes), "contact_id")
    if names is not None:
        editors = broadcast_map_join(editors, names, "contact_id")
    return editors.withColumns({"source": lit("editor"), "type": lit("person")})


def crm_identity_columns(*, cleaned: bool) -> list[Column]:
    """Return the CRM ``id``, ``contact_type`` and ``display_name`` columns. Requires ``type``.

    Set ``cleaned`` if names have been cleaned, so ``last_name`` holds an organisation's full name.
    """
    is_org = col("type") == "org"
    name = display_name("initials", "particle", "last_name")
    return alias_columns(
        id="contact_id",
        contact_type=when(is_org, "Organization").otherwise("Individual"),
        display_name=(
            when(is_org, trim("last_name")).otherwise(name) if cleaned else name
        ),
    )
