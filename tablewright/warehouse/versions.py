"""Versioned tables, updated by publishing full snapshots.

Each version is written to its own directory and recorded in a journal before the catalog is
pointed at it. Readers never see a partially written version, and earlier versions stay readable.
Assumes a single writer.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StructType

from tablewright.operators.stack import union_all
from tablewright.runtime.files import Folder, OwnFolder
from tablewright.runtime.sizes import compact_if_small
from tablewright.warehouse.catalog import (
    Warehouse,
    get_missing_columns,
    describe_parquet_table,
    set_table_location,
)
from tablewright.warehouse.journal import Journal, format_sequence_key

BatchId = int | str | None


@dataclass(frozen=True)
class Version:
    """A full table snapshot, produced by applying ``batch`` to version ``parent``."""

    number: int
    parent: int | None
    batch: BatchId
    path: str
    schema_json: str
    partition_by: list[str]

    @property
    def schema(self) -> StructType:
        """The schema this version was written with."""
        return StructType.fromJson(json.loads(self.schema_json))


@dataclass(frozen=True)
class VersionCounts:
    """A version's row count and distinct non-null key count."""

    rows: int = 0
    keys: int = 0


class VersionedTable:
    """A catalog table and its versions, stored in ``<warehouse>/<table>_versions``.

    State is recovered on initialisation. A table missing from the catalog is re-registered at the
    last active version; a table populated externally is recorded as a version in place,
    without copying its data.
    """

    def __init__(self, warehouse: Warehouse, table: str) -> None:
        self.spark = warehouse.spark
        self.name = warehouse.table_name(table)
        self.current: Version | None = None
        self._folder = Folder(self.spark, warehouse.path(f"{table}_versions"))
        self._written = Journal(self.spark, self._folder.child("_versions"))
        self._switches = Journal(self.spark, self._folder.child("_switches"))
        self._counts = Journal(self.spark, self._folder.child("_counts"))
        self._withdrawn = Journal(self.spark, self._folder.child("_withdrawn"))
        self._own_folders: dict[int, OwnFolder] = {}
        self._switch_count = len(self._switches.keys())
        self.versions = [
            Version(**self._written.get(key)) for key in self._written.keys()
        ]
        self._recover()

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version with its own schema or, by default, the catalog table with every column it has ever had."""
        if version is None:
            return self.spark.table(self.name)
        return self.spark.read.schema(version.schema).parquet(version.path)

    def version(self, number: int) -> Version:
        """Return the version with the given number."""
        if number not in range(len(self.versions)):
            raise ValueError(f"{self.name} has no version {number}")
        return self.versions[number]

    def lineage(self) -> list[Version]:
        """Return the current version and its ancestors, oldest first. Rolled-back versions are excluded."""
        chain = [self.current] if self.current else []
        while chain and chain[-1].parent is not None:
            chain.append(self.versions[chain[-1].parent])
        return chain[::-1]

    def has_applied(self, batch: BatchId) -> bool:
        """Return whether the current version includes the batch."""
        return any(version.batch == batch for version in self.lineage())

    def unpublished(self, batch: BatchId) -> Version | None:
        """Return the version that an interrupted run wrote for this batch but never published, if any."""
        last_switch = self._last_switch()
        if len(self.versions) <= (
            last_switch["versions_written"] if last_switch else 0
        ):
            return None
        latest_version = self.versions[-1]
        return latest_version if latest_version.batch == batch else None

    def write(
        self,
        df: DataFrame,
        batch: BatchId = None,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> Version:
        """Write the next version without publishing it.

        ``check`` is called on the written data; if it raises, no version is recorded.
        """
        if self.current:
            self._require_fit(df.schema, partition_by)
        folder = self._folder.new_folder(f"v{len(self.versions):05d}")
        compact_if_small(df).write.partitionBy(*partition_by).parquet(folder.path)
        if check:
            check(self.spark.read.schema(df.schema).parquet(folder.path))
        version = self._record(batch, folder.path, df.schema, partition_by)
        self._own_folders[version.number] = folder
        return version

    def switch(self, version: Version) -> None:
        """Point the table at a newer or older version without rewriting data."""
        if not self.is_readable(version):
            raise ValueError(
                f"version {version.number} of {self.name} has been removed"
            )
        set_table_location(self.spark, self.name, version.schema, version.path)
        self._note_switch(version)

    def publish(
        self,
        df: DataFrame,
        batch: BatchId = None,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write the next version, switch to it and read the table back."""
        self.switch(self.write(df, batch, partition_by, check))
        return self.read()

    def withdraw(self, batch: int) -> None:
        """Permanently mark a batch as withdrawn and roll back to the version before it."""
        if batch not in self.withdrawn_batches():
            self._last_version_without({batch})
            self._withdrawn.put(str(batch), {})
        self.leave_withdrawn()

    def withdrawn_batches(self) -> list[int]:
        """Return the IDs of batches that must not be reapplied."""
        return sorted(map(int, self._withdrawn.keys()))

    def leave_withdrawn(self) -> None:
        """Roll back if the current version includes a withdrawn batch, which can happen after an interrupted run."""
        if (
            version := self._last_version_without(set(self.withdrawn_batches()))
        ) != self.current:
            self.switch(version)

    def is_readable(self, version: Version) -> bool:
        """Return whether the version's data directory still exists."""
        return Folder(self.spark, version.path).exists()

    def counts(self, key: str) -> list[VersionCounts]:
        """Return each version's row and key counts. They are computed once and persist after its files are deleted."""
        journal_keys = {
            version.number: f"{key}-{format_sequence_key(version.number)}"
            for version in self.versions
        }
        uncounted = [
            version
            for version in self.versions
            if self._counts.get(journal_keys[version.number]) is None
        ]
        if uncounted:
            keys_df = union_all(
                self.read(version).select(lit(version.number), key)
                for version in uncounted
            )
            counts_df = (
                keys_df.toDF("number", "key")
                .groupBy("number")
                .agg(count("*"), count_distinct("key"))
            )
            counts_by_version = {
                number: VersionCounts(*counts)
                for number, *counts in counts_df.collect()
            }
            for version in uncounted:
                self._counts.put(
                    journal_keys[version.number],
                    asdict(counts_by_version.get(version.number, VersionCounts())),
                )
        return [
            VersionCounts(**self._counts.get(journal_key))
            for journal_key in journal_keys.values()
        ]

    def expire(self, keep: int) -> list[Version]:
        """Delete the files of all versions except the latest ``keep`` and the current one.

        Only directories written by this instance are deleted, since a path read from a journal
        or the catalog could point anywhere. Returns all expired versions; any that are
        still readable must be cleaned up externally.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        expired = [
            version for version in self.versions[:-keep] if version != self.current
        ]
        for version in expired:
            if folder := self._own_folders.pop(version.number, None):
                folder.remove()
        return expired

    def _require_fit(self, schema: StructType, partition_by: Sequence[str]) -> None:
        """Fail before writing if the schema or partitioning would prevent an atomic switch to the new version."""
        info = describe_parquet_table(self.spark, self.name)
        if info.partition_by or (partition_by and info.reads_subfolders):
            raise ValueError(
                f"the catalog fixes the folder layout of {self.name}, so it cannot take this version"
            )
        get_missing_columns(self.spark, self.name, schema)

    def _last_version_without(self, batches: set[int]) -> Version | None:
        first_affected = next(
            (version for version in self.lineage() if version.batch in batches), None
        )
        if first_affected is None:
            return self.current
        if first_affected.parent is None or not self.is_readable(
            self.versions[first_affected.parent]
        ):
            raise ValueError(
                f"{self.name} has no version left from before batch {first_affected.batch}"
            )
        return self.versions[first_affected.parent]

    def _recover(self) -> None:
        last_switch = self._last_switch()
        journal_version = self.versions[last_switch["version"]] if last_switch else None
        if not self.spark.catalog.tableExists(self.name):
            if journal_version:
                set_table_location(
                    self.spark, self.name, journal_version.schema, journal_version.path
                )
            self.current = journal_version
            return
        info = describe_parquet_table(self.spark, self.name)
        catalog_version = next(
            (version for version in self.versions if version.path == info.location),
            None,
        )
        self.current = catalog_version or self._record(
            None, info.location, self.read().schema, info.partition_by
        )
        if self.current != journal_version:
            self._note_switch(self.current)

    def _record(
        self, batch: BatchId, path: str, schema: StructType, partition_by: Sequence[str]
    ) -> Version:
        parent = self.current.number if self.current else None
        version = Version(
            len(self.versions), parent, batch, path, schema.json(), list(partition_by)
        )
        self._written.put(format_sequence_key(version.number), asdict(version))
        self.versions.append(version)
        return version

    def _note_switch(self, version: Version) -> None:
        entry = {"version": version.number, "versions_written": len(self.versions)}
        self._switches.put(format_sequence_key(self._switch_count), entry)
        self._switch_count += 1
        self.current = version

    def _last_switch(self) -> dict[str, int] | None:
        return (
            self._switches.get(format_sequence_key(self._switch_count - 1))
            if self._switch_count
            else None
        )
