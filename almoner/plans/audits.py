"""Pre-migration data quality checks for records that would be rejected, dropped or overwritten."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    struct,
    substring,
    translate,
    trim,
    upper,
    when,
)

from almoner.functions.attributes import (
    BANK_ATTRIBUTE,
    EMAIL_ATTRIBUTE,
    PHONE_ATTRIBUTE,
    has_iban_format,
    has_valid_check_digits,
    extract_holder,
    extract_iban,
)
from almoner.functions.codes import CODE_WIDTH, split_codes
from almoner.functions.columns import alias_columns
from almoner.functions.numbers import total
from almoner.functions.text import normalize_code, is_blank, text_equals, lookup_value
from almoner.operators.bank_accounts import get_bank_attributes
from almoner.operators.contacts import (
    classify_contact_type,
    crm_identity_columns,
    in_id_range,
    select_rejected_relations,
    with_contact_id,
)
from almoner.operators.ledger import (
    consolidate_ledger_accounts,
    is_income,
    to_contributions,
)
from almoner.operators.mandates import filter_active_mandates
from almoner.operators.pointers import get_contact_foreign_keys
from almoner.operators.profiling import profile_columns
from almoner.operators.recodes import get_editor_ids, join_code_book, join_recode
from almoner.plans.inputs import read_contacts
from almoner.relational.joins import flag_key_exists
from almoner.relational.rewrite import union_by_name
from almoner.rules import DEFAULT_RULES, Rules
from almoner.sources.tables import read_table
from almoner.sources.workspace import Workspace


def check_contact_keys(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report contact keys that are missing, malformed, out of range, duplicated or editor IDs.

    ``version_count`` distinguishes exact duplicates from different records that share a key.
    """
    relations = read_table(spark, data_dir, "relations")
    versions = with_contact_id(relations.groupBy(relations.columns).count())
    raw_key = when(~is_blank("relatienr"), col("relatienr"))
    key_text = coalesce(col("contact_id").cast("string"), raw_key, lit(""))
    key_counts = versions.groupBy("contact_id", key_text.alias("key_text")).agg(
        *alias_columns(row_count=F.sum("count"), version_count=count("*"))
    )
    problem = (
        when(col("key_text") == "", "missing")
        .when(isnull("contact_id"), "malformed")
        .when(~in_id_range("contact_id", rules.contacts), "out_of_range")
        .when(col("row_count") > 1, "repeated")
        .when(col("is_editor"), "editor_clash")
    )
    return (
        flag_key_exists(
            key_counts,
            get_editor_ids(read_table(spark, data_dir, "recodes")),
            "is_editor",
        )
        .select("key_text", problem.alias("problem"), "row_count", "version_count")
        .dropna(subset="problem")
    )


def list_rejected_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the legacy contact rows that the migration will quarantine for manual correction."""
    return select_rejected_relations(read_table(spark, data_dir, "relations"))


def find_orphan_references(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows in each table whose contact foreign key has no match in ``relations``."""
    relations = with_contact_id(read_table(spark, data_dir, "relations"))
    known_ids = relations.select("contact_id").distinct()
    orphan_counts = (
        read_table(spark, data_dir, foreign_key.table)
        .groupBy(foreign_key.contact_id.alias("contact_id"))
        .agg(count("*").alias("row_count"))
        .dropna()
        .join(known_ids, "contact_id", "left_anti")
        .select(lit(foreign_key.table).alias("source_table"), "*")
        for foreign_key in get_contact_foreign_keys(rules.notes)
    )
    return union_by_name(*orphan_counts)


def find_unmapped_values(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count unmapped legacy codes, which would be defaulted or passed through unchanged.

    Covers user codes, country codes, the accounts of active mandates, and income accounts after
    consolidation. Null and blank codes are also defaulted and are reported in separate rows. Each
    table is aggregated by code before the lookup join.
    """
    workspace = Workspace(spark, data_dir)

    def count_unmapped(
        table: str, df: DataFrame, map_name: str, code: Column
    ) -> DataFrame:
        code_counts = df.groupBy(code.alias("value")).count()
        if map_name == "country":
            country_list = rules.contacts.country_list
            mapped = join_code_book(
                code_counts, workspace.source("code_book"), country_list, "value", "new"
            )
        else:
            mapped = join_recode(
                code_counts, workspace.source("recodes"), map_name, "value", "new"
            )
        source_columns = alias_columns(source_table=lit(table), map_name=lit(map_name))
        return mapped.filter(isnull("new")).select(
            *source_columns, "value", *alias_columns(row_count="count")
        )

    mandates = filter_active_mandates(workspace.source("agreements"), rules.mandates)
    income = workspace.source("postings").filter(is_income(rules.ledger))
    income = consolidate_ledger_accounts(income, rules.ledger)
    return union_by_name(
        count_unmapped(
            "relations", workspace.source("relations"), "editor", normalize_code("opc")
        ),
        count_unmapped(
            "relations", workspace.source("relations"), "country", normalize_code("lan")
        ),
        count_unmapped(
            "note_headers",
            workspace.source("note_headers"),
            "editor",
            normalize_code("opc"),
        ),
        count_unmapped("agreements", mandates, "account", col("account")),
        count_unmapped("postings", income, "account", col("rekening")),
    )


def find_unloadable_contributions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the exported contributions whose donor will not be in the CRM after the migration.

    The importer would reject these or, worse, attribute them to an extra contact assigned that ID.
    All non-numeric keys are grouped under a null ``contact_id``.
    """
    workspace = Workspace(spark, data_dir)
    donor_totals = (
        to_contributions(
            workspace.source("postings"), workspace.source("recodes"), rules.ledger
        )
        .groupBy(col("contribution_contact_id").alias("contact_id"))
        .agg(
            *alias_columns(
                contribution_count=count("*"), total_amount=total("total_amount")
            )
        )
    )
    retained_ids = (
        workspace.source("crm_contacts")
        .filter(~in_id_range("id", rules.contacts))
        .select("id")
    )
    post_migration_ids = (
        read_contacts(spark, data_dir, rules).select("contact_id").union(retained_ids)
    )
    return donor_totals.join(post_migration_ids, "contact_id", "left_anti")


def audit_lost_attributes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count phone, e-mail and bank attributes by outcome: eligible for a slot, or drop reason."""
    contact_rules = rules.contacts
    slot_limits = {
        PHONE_ATTRIBUTE: contact_rules.phone_slots,
        EMAIL_ATTRIBUTE: contact_rules.email_slots,
        BANK_ATTRIBUTE: contact_rules.bank_slots,
    }
    attributes = read_table(spark, data_dir, "relation_attributes")
    attributes = attributes.withColumn("kind", normalize_code("sleutelcd"))
    attributes = attributes.filter(col("kind").isin(*slot_limits))
    has_valid_slot = col("volgnummer").between(1, lookup_value("kind", slot_limits))
    drop_reason = (
        when(~col("generiek").eqNullSafe(0), "generic")
        .when((col("kind") == PHONE_ATTRIBUTE) & text_equals("codebalk", "FAX"), "fax")
        .when(~has_valid_slot.eqNullSafe(True), "bad_slot")
        .when(isnull("sleutelwrd"), "no_value")
    )
    slot = when(isnull("flaw"), col("volgnummer")).alias("slot")
    flagged = with_contact_id(attributes).withColumn("flaw", drop_reason)
    attribute_counts = flagged.groupBy("contact_id", "kind", "flaw", slot).count()
    contacts = read_contacts(spark, data_dir, rules).select("contact_id")

    def build_outcome(name: Column, row_count: Column) -> Column:
        return struct(alias_columns(fate=name, rows=row_count.cast("bigint")))

    group_size = col("count")
    outcomes = (
        when(~col("has_contact"), array(build_outcome(lit("no_contact"), group_size)))
        .when(isnotnull("flaw"), array(build_outcome(col("flaw"), group_size)))
        .otherwise(
            array(
                build_outcome(lit("eligible"), lit(1)),
                build_outcome(lit("slot_taken"), group_size - 1),
            )
        )
    )
    return (
        flag_key_exists(attribute_counts, contacts, "has_contact")
        .select("kind", inline(outcomes))
        .groupBy("kind", "fate")
        .agg(F.sum("rows").alias("row_count"))
        .filter(col("row_count") > 0)
    )


def audit_code_straddles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find false positives where a rule's code only matches across two adjacent contact codes."""
    rule_codes = {
        code.upper()
        for rule in rules.contacts.segments.values()
        for code in (*rule.all_of, *rule.any_of, *rule.none_of)
        if len(code) == CODE_WIDTH
    }
    contacts = read_contacts(spark, data_dir, rules).withColumn("codes", upper("codes"))
    absent_codes = array_except(lit(sorted(rule_codes)), split_codes("codes"))
    position = col("position")
    code_start = position - (position - 1) % CODE_WIDTH
    return (
        contacts.withColumn("code", explode(absent_codes))
        .withColumn("position", F.position("code", "codes"))
        .filter(position > 0)
        .withColumn("pieces", substring("codes", code_start, 2 * CODE_WIDTH))
        .select("contact_id", "code", "position", "pieces")
    )


def profile_legacy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text and date column of the contact table and the ledger."""
    profiles = (
        profile_columns(read_table(spark, data_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in ("relations", "postings")
    )
    return union_by_name(*profiles)


def diff_contacts_against_crm(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Diff the legacy contacts against the CRM contacts in the migrated ID range, as a dry run."""
    contacts = classify_contact_type(
        read_contacts(spark, data_dir, rules), rules.contacts
    )
    legacy = contacts.select(crm_identity_columns(cleaned=False)).toDF(
        "id", "legacy_type", "legacy_name"
    )
    crm = read_table(spark, data_dir, "crm_contacts").filter(
        in_id_range("id", rules.contacts)
    )
    crm = crm.select(
        "id",
        *alias_columns(crm_id="id", crm_type="contact_type", crm_name="display_name"),
    )

    type_differs = ~col("legacy_type").eqNullSafe(col("crm_type"))
    name_differs = ~lower("legacy_name").eqNullSafe(lower(trim("crm_name")))
    difference = (
        when(isnull("crm_id"), "legacy_only")
        .when(isnull("legacy_type"), "crm_only")
        .when(type_differs & name_differs, "type_and_name")
        .when(type_differs, "type")
        .when(name_differs, "name")
    )
    return (
        legacy.join(crm, "id", "full_outer")
        .withColumn("difference", difference)
        .dropna(subset="difference")
        .select(
            "id", "difference", "legacy_type", "crm_type", "legacy_name", "crm_name"
        )
    )


def validate_ibans(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate the IBAN format and check digits of every legacy bank account.

    ``valid_long`` marks valid IBANs that are too long for the mandate account holder lookup.
    """
    raw_iban = coalesce(extract_iban("raw_value"), lit(""))
    iban = translate(raw_iban, string.ascii_lowercase, string.ascii_uppercase)
    status = (
        when(col("iban") == "", "empty")
        .when(~has_iban_format("iban"), "malformed")
        .when(~has_valid_check_digits("iban"), "bad_checksum")
        .when(length("iban") > rules.mandates.holder_iban_width, "valid_long")
        .otherwise("valid")
    )
    accounts = get_bank_attributes(read_table(spark, data_dir, "relation_attributes"))
    return accounts.select("contact_id", "slot", iban.alias("iban")).withColumn(
        "status", status
    )


def shared_bank_accounts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the bank accounts shared by multiple contacts, which make IBAN lookups ambiguous."""
    holder = nullif(lower(ltrim(extract_holder("remark"))), lit(""))
    shared_accounts = (
        get_bank_attributes(read_table(spark, data_dir, "relation_attributes"))
        .dropna(subset="contact_id")
        .groupBy(upper(extract_iban("raw_value")).alias("iban"))
        .agg(
            count_distinct("contact_id").alias("contact_count"),
            F.min("contact_id").alias("lowest_contact_id"),
            F.max("contact_id").alias("highest_contact_id"),
            count_distinct(holder).alias("holder_count"),
        )
        .filter((col("iban") != "") & (col("contact_count") > 1))
    )
    mandate_counts = (
        filter_active_mandates(
            read_table(spark, data_dir, "agreements"), rules.mandates
        )
        .groupBy(upper(trim("iban")).alias("iban"))
        .agg(count("*").alias("mandate_count"))
    )
    return shared_accounts.join(mandate_counts, "iban", "left").fillna(
        {"mandate_count": 0}
    )
