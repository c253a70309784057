"""Detect duplicate contacts and cluster related ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    size,
    trim,
    when,
)

from almoner.functions.attributes import BANK_ATTRIBUTE, EMAIL_ATTRIBUTE, extract_iban
from almoner.functions.columns import alias_columns
from almoner.functions.names import normalize_compact
from almoner.operators.channels import filter_attributes
from almoner.relational.edit_distance import find_similar_name_pairs
from almoner.relational.graph import connected_components
from almoner.relational.joins import lookup_join, tiled_join
from almoner.relational.keys import find_duplicate_keys
from almoner.relational.ranking import top_k_per_group
from almoner.rules import ContactRules
from almoner.sources.scratch import materialize


def find_near_duplicate_pairs(contacts: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs with the same address and initials, and surnames within ``max_distance`` edits.

    Distinct surnames are paired by edit signature, and only matching pairs are joined back to
    contacts. The cost of a large block therefore depends on its duplicates, not all its pairs.
    """
    # Normalisation strips slashes, so the delimiter cannot occur inside a value.
    blocking_key = concat_ws("/", "postcode", "house_number", "initials")
    candidates = _normalize_match_fields(contacts).select(
        "contact_id", *alias_columns(block=blocking_key, name="last_name")
    )
    candidates = lookup_join(
        candidates, find_duplicate_keys(candidates, "block"), "block", "left_semi"
    )
    candidates = materialize(candidates, "housemates")

    name_pairs = find_similar_name_pairs(
        candidates.select("block", "name").distinct(), max_distance
    )
    left = lookup_join(candidates, name_pairs, ["block", "name"], "inner").drop("name")
    right = candidates.withColumnsRenamed(
        {"contact_id": "other_id", "name": "other_name"}
    )
    pairs = tiled_join(materialize(left, "name-pairs"), right, ["block", "other_name"])

    ids = col("contact_id"), col("other_id")
    return pairs.filter((col("distance") > 0) | (ids[0] < ids[1])).select(
        *alias_columns(contact_id=least(*ids), other_id=greatest(*ids)), "distance"
    )


def find_exact_duplicates(contacts: DataFrame) -> DataFrame:
    """Return ``(contact_id, survivor_id)`` for each duplicate by normalised name and address.

    The survivor is the contact with the lowest id in the group.
    """
    normalized = _normalize_match_fields(contacts)
    match_columns = [name for name in normalized.columns if name != "contact_id"]
    groups = normalized.groupBy(match_columns).agg(
        *alias_columns(survivor_id=F.min("contact_id"), size=count("*"))
    )
    duplicates = lookup_join(
        normalized, groups.filter(col("size") > 1), match_columns, "inner"
    )
    non_survivors = duplicates.filter(col("contact_id") != col("survivor_id"))
    return non_survivors.select("contact_id", "survivor_id")


def build_shared_identifier_edges(
    contacts: DataFrame, attributes: DataFrame, max_holders: int, rules: ContactRules
) -> DataFrame:
    """Build edges ``(a, b)`` between contacts that share a bank account or e-mail address.

    Edges run from the lowest contact id to each holder. An identifier with more than
    ``max_holders`` holders is treated as a placeholder and produces no edges. At most
    ``max_holders + 1`` holders are collected per identifier, which is enough to detect this.
    """
    is_bank = col("kind") == BANK_ATTRIBUTE
    value = lower(when(is_bank, extract_iban("raw_value")).otherwise(trim("raw_value")))
    max_slots = when(is_bank, rules.bank_slots).otherwise(rules.email_slots)
    identifiers = (
        filter_attributes(attributes, [BANK_ATTRIBUTE, EMAIL_ATTRIBUTE], rules)
        .filter(col("slot").between(1, max_slots))
        .select("contact_id", "kind", value.alias("value"))
        .filter(col("value") != "")
    )
    contact_identifiers = lookup_join(
        identifiers, contacts.select("contact_id"), "contact_id", "left_semi"
    )
    holders = (
        top_k_per_group(
            contact_identifiers.distinct(),
            ["kind", "value"],
            ["contact_id"],
            max_holders + 1,
        )
        .groupBy("kind", "value")
        .agg(collect_list("contact_id").alias("holders"))
        .filter(size("holders").between(2, max_holders))
    )
    return holders.select(alias_columns(a=array_min("holders"), b=explode("holders")))


def cluster_contacts(contacts: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each contact the minimum id and the size of its connected component."""
    components = materialize(connected_components(edges), "components")
    clusters = components.groupBy("component").agg(
        *alias_columns(cluster_id=F.min("node"), cluster_size=count("*"))
    )
    assignments = lookup_join(components, clusters, "component").withColumnRenamed(
        "node", "contact_id"
    )
    return contacts.join(assignments, "contact_id", "left").select(
        "contact_id",
        coalesce("cluster_id", "contact_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _normalize_match_fields(contacts: DataFrame) -> DataFrame:
    """Normalise case and punctuation in names and addresses, dropping contacts missing either."""
    match_columns = ("initials", "particle", "last_name", "postcode", "house_number")
    normalized = contacts.select(
        "contact_id", *(normalize_compact(name).alias(name) for name in match_columns)
    )
    return normalized.filter(
        (col("last_name") != "") & (col("postcode") != "") & (col("house_number") != "")
    )
