"""Define and remap the foreign keys from legacy tables to contacts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, length, lpad, substring

from almoner.functions.numbers import key_number
from almoner.operators.notes import note_owner_id
from almoner.relational.joins import lookup_join
from almoner.rules import NoteRules


@dataclass(frozen=True)
class ContactForeignKey:
    """A foreign key from ``table`` to contacts.

    The string column ``key`` holds ``contact_id`` after a prefix of ``prefix_length`` characters.
    """

    table: str
    noun: str
    key: str
    contact_id: Column
    prefix_length: int = 0


def get_contact_foreign_keys(rules: NoteRules) -> list[ContactForeignKey]:
    """Return the foreign key of every table that references contacts."""
    contact_id = key_number("relatienr")
    prefix_length = len(rules.contact_owner_type)
    return [
        ContactForeignKey("relation_attributes", "attributes", "relatienr", contact_id),
        ContactForeignKey("agreements", "agreements", "relatienr", contact_id),
        ContactForeignKey("postings", "postings", "relatienr", contact_id),
        ContactForeignKey(
            "note_headers", "notes", "sleutel", note_owner_id(rules), prefix_length
        ),
    ]


def remap_foreign_key(
    df: DataFrame, foreign_key: ContactForeignKey, merges: DataFrame
) -> DataFrame:
    """Remap references to contacts in ``merges(contact_id, survivor_id)`` to their survivors.

    The key's prefix and zero padding are preserved. The survivor has the lower id, so it always
    fits the original width.
    """
    joined = lookup_join(
        df.withColumn("contact_id", foreign_key.contact_id), merges, "contact_id"
    )
    width = length(foreign_key.key) - foreign_key.prefix_length
    remapped_key = concat(
        substring(foreign_key.key, 1, foreign_key.prefix_length),
        lpad(col("survivor_id").cast("string"), width, "0"),
    )
    return joined.withColumn(
        foreign_key.key, coalesce(remapped_key, foreign_key.key)
    ).select(df.columns)
