"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

Every write goes to a new subfolder of the table. It is committed once an empty marker file, whose
name also records the row count, exists in ``_commits``::

    crm_contacts/000001.replace.3fa1c2d0/part-....parquet
    crm_contacts/000002.append.batch-7.90be41aa/part-....parquet
    crm_contacts/_commits/000001.replace.3fa1c2d0.rows-9264
    crm_contacts/_commits/000002.append.batch-7.90be41aa.rows-12

The current snapshot is the latest replace commit plus all later appends. Files are never
overwritten or deleted, so a job can read a table while replacing it. Concurrent writers are not
supported.

A streaming query tracks what it has written only through its own checkpoint. It therefore takes
exclusive ownership of its tables with an ``owner-<stream>`` marker, after which all other writers
are rejected.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from almoner.sources.files import create_marker, list_folder, save_parquet

WRITE_MODES = ("create", "replace", "append")

_OWNER_PREFIX = "owner-"
_LABEL_PATTERN = re.compile(r"[\w-]+")
_COMMIT_MARKER_PATTERN = re.compile(
    rf"(?P<folder>(?P<number>\d+)\.(?P<mode>replace|append)(\.(?P<label>{_LABEL_PATTERN.pattern}))?\.\w+)"
    r"\.rows-(?P<rows>\d+)"
)


@dataclass(frozen=True, order=True)
class Commit:
    """Metadata for one committed write."""

    number: int
    mode: str
    folder: str
    row_count: int
    label: str | None


class StoredTable:
    """An output table at ``path``. ``save`` writes rows to a new folder, as Parquet by default."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        save: Callable[[DataFrame, str], None] = save_parquet,
    ) -> None:
        self.spark = spark
        self.path = path
        self._save = save
        self._written_schema: StructType | None = None
        self._owned_commits: list[Commit] | None = None

    def commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        if self._owned_commits is not None:
            return self._owned_commits
        return self._apply([], self._markers())

    def check_owner(self, owner: str | None) -> list[Commit]:
        """Check that ``owner`` (a stream, or None for a batch job) may write; return the commits."""
        markers = self._markers()
        commits = self._apply([], markers)
        owners = {
            name.removeprefix(_OWNER_PREFIX)
            for name in markers
            if name.startswith(_OWNER_PREFIX)
        }
        if commits and not owners:
            owners = {None}
        if other_owners := owners - {owner}:
            current_owner = (
                f"the stream {name}" if (name := other_owners.pop()) else "batch jobs"
            )
            raise FileExistsError(
                f"the table at {self.path} is written by {current_owner} only"
            )
        return commits

    def claim(self, owner: str) -> None:
        """Take exclusive write ownership. Commits are then cached, as no other writer can add any."""
        self._owned_commits = self.check_owner(owner)
        if _OWNER_PREFIX + owner not in self._markers():
            create_marker(self.spark, f"{self.path}/_commits/{_OWNER_PREFIX}{owner}")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self.commits())

    def labels(self) -> set[str]:
        """Return the labels of the appends in the current snapshot."""
        return {commit.label for commit in self.commits() if commit.label}

    def folders(self) -> list[str]:
        """Return the data folders of the current snapshot."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return [commit.folder for commit in commits]

    def row_count(self) -> int:
        """Return the total row count from the commit metadata."""
        return sum(commit.row_count for commit in self.commits())

    def read(self) -> DataFrame:
        """Read the current snapshot of a Parquet table, using the schema of its latest write.

        Later writes do not affect the returned DataFrame.
        """
        folders = self.folders()
        schema = self._written_schema or self.spark.read.parquet(folders[-1]).schema
        return self.spark.read.schema(schema).parquet(*folders)

    def replace(self, rows: DataFrame) -> StoredTable:
        """Replace the table's contents with ``rows``."""
        return self._commit(rows, "replace", None)

    def append(self, rows: DataFrame, label: str | None = None) -> StoredTable:
        """Append rows, superseding any earlier append with the same ``label``."""
        if label is not None and not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label consists of letters, digits, _ and -, not {label!r}"
            )
        return self._commit(rows, "append", label)

    def write(self, rows: DataFrame, mode: str) -> StoredTable:
        """Write using one of :data:`WRITE_MODES`. ``create`` fails if the table already exists."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}"
            )
        if mode == "create" and self.exists():
            raise FileExistsError(f"there already is a table at {self.path}")
        return self.append(rows) if mode == "append" else self.replace(rows)

    def _commit(self, rows: DataFrame, mode: str, label: str | None) -> StoredTable:
        is_owned = self._owned_commits is not None
        prior_commits = self._owned_commits if is_owned else self.check_owner(None)
        commit_number = max((commit.number for commit in prior_commits), default=0) + 1
        folder_name = ".".join(
            filter(None, [f"{commit_number:06d}", mode, label, uuid.uuid4().hex[:8]])
        )
        observation = Observation()
        self._save(
            rows.observe(observation, count("*").alias("rows")),
            f"{self.path}/{folder_name}",
        )
        marker = f"{folder_name}.rows-{observation.get['rows']}"
        create_marker(self.spark, f"{self.path}/_commits/{marker}")
        self._written_schema = rows.schema
        if is_owned:
            self._owned_commits = self._apply(prior_commits, [marker])
        return self

    def _markers(self) -> list[str]:
        return list_folder(self.spark, f"{self.path}/_commits")

    def _apply(self, commits: list[Commit], markers: list[str]) -> list[Commit]:
        """Replay ``commits`` and those parsed from ``markers``, and return the active commits."""
        new_commits = (
            Commit(
                number=int(match["number"]),
                mode=match["mode"],
                folder=f"{self.path}/{match['folder']}",
                row_count=int(match["rows"]),
                label=match["label"],
            )
            for match in map(_COMMIT_MARKER_PATTERN.fullmatch, markers)
            if match
        )
        active_commits: dict[str | int, Commit] = {}
        for commit in sorted([*commits, *new_commits]):
            if commit.mode == "replace":
                active_commits.clear()
            active_commits[commit.label or commit.number] = commit
        return sorted(active_commits.values())
