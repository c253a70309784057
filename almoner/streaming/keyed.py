"""Keyed output tables that support streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from almoner.relational.ranking import first_per_key
from almoner.sources.store import StoredTable


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``version`` for each ``key``.

    Upserts only append, and reads deduplicate by key. The table is compacted into a single commit
    once it exceeds ``max_parts`` commits, which avoids a full rewrite on every batch. Upserts are
    idempotent because the version is stored in the row itself.
    """

    table: StoredTable
    key: Sequence[str]
    version: Sequence[str]
    max_parts: int = 50

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        self.table.append(df, label)
        if len(self.table.commits()) > self.max_parts:
            self.table.replace(self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return first_per_key(
            self.table.read(), self.key, [desc(name) for name in self.version]
        )
