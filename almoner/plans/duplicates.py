"""Jobs that detect and merge duplicate contacts and resolve links between contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from almoner.functions.columns import alias_columns
from almoner.operators.contacts import select_migratable_contacts, with_contact_id
from almoner.operators.duplicates import (
    cluster_contacts,
    find_exact_duplicates,
    find_near_duplicate_pairs,
    build_shared_identifier_edges,
)
from almoner.operators.pointers import get_contact_foreign_keys, remap_foreign_key
from almoner.plans.inputs import read_contacts
from almoner.relational.graph import resolve_link_chains
from almoner.relational.joins import lookup_join
from almoner.rules import DEFAULT_RULES, Rules
from almoner.sources.scratch import materialize
from almoner.sources.tables import read_table
from almoner.sources.workspace import Workspace


def duplicate_contact_pairs(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    max_distance: int = 2,
) -> DataFrame:
    """Find contact pairs at the same address whose surnames are within ``max_distance`` edits."""
    return find_near_duplicate_pairs(
        read_contacts(spark, data_dir, rules), max_distance
    )


def merge_duplicate_contacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge contacts with the same name and address into the one with the lowest ID.

    Writes the deduplicated ``merged_relations`` and a ``merged_`` copy of every table with a
    foreign key to contacts. Returns each merged contact with its survivor and the number of rows
    reassigned.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    foreign_keys = get_contact_foreign_keys(rules.notes)
    workspace.check("relations", *(foreign_key.table for foreign_key in foreign_keys))
    relations = workspace.source("relations")
    merges = materialize(
        find_exact_duplicates(select_migratable_contacts(relations, rules.contacts)),
        "merges",
    )

    deduplicated = lookup_join(
        with_contact_id(relations), merges, "contact_id", "left_anti"
    )
    tables = {"merged_relations": deduplicated.drop("contact_id")}
    report = merges
    for foreign_key in foreign_keys:
        child_df = workspace.source(foreign_key.table)
        tables[f"merged_{foreign_key.table}"] = remap_foreign_key(
            child_df, foreign_key, merges
        )
        row_counts = child_df.groupBy(foreign_key.contact_id.alias("contact_id")).agg(
            count("*").alias(f"moved_{foreign_key.noun}")
        )
        report = report.join(row_counts, "contact_id", "left")
    workspace.replace(**tables)
    return report.fillna(0)


def contact_identity_clusters(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    max_holders: int = 20,
) -> DataFrame:
    """Cluster contacts into connected components by shared bank account or email address.

    Identifiers shared by more than ``max_holders`` contacts are ignored as placeholders.
    """
    contacts = read_contacts(spark, data_dir, rules).select("contact_id")
    attributes = read_table(spark, data_dir, "relation_attributes")
    edges = build_shared_identifier_edges(
        contacts, attributes, max_holders, rules.contacts
    )
    return cluster_contacts(contacts, edges)


def resolve_address_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve shared addresses to their final owner, flagging cycles and dangling references."""
    links = read_table(spark, data_dir, "crm_contacts").select(
        "id", col("address_owner_id").alias("target")
    )
    return resolve_link_chains(links).select(
        "id",
        "status",
        *alias_columns(final_owner_id="target", hops=col("hops").cast("int")),
    )
