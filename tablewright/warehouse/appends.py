"""Exactly-once appends to a plain Parquet table.

An append writes rows to a hidden staging directory, saves a commit record, then renames the directory
into the table, so it is atomic for readers. If there is no commit record, the table is unchanged;
if there is one, recovery only needs to complete the move.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.stack import conform_by_name
from tablewright.runtime.files import Folder
from tablewright.warehouse.catalog import (
    describe_parquet_table,
    enable_recursive_lookup,
)
from tablewright.warehouse.journal import Journal

_STAGING_DIR = "_staging"


class AppendLog:
    """Commit log of appends to one table, each identified by a caller-supplied idempotency token.

    :param metadata_dir: the directory that stores the commit records. Defaults to the table location,
        so that truncating the table also clears them.
    :param partition_by: the partition columns, if any, of a table whose directory layout must be preserved.
        Its appends are moved file by file, so they are still exactly-once but not atomic.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        metadata_dir: str | None = None,
        partition_by: Sequence[str] | None = None,
    ) -> None:
        info = describe_parquet_table(spark, table)
        if info.partition_by and info.partition_by != tuple(partition_by or ()):
            raise ValueError(
                f"{table} is partitioned, so an append cannot appear in it at once"
            )
        if partition_by is None and not info.reads_subfolders:
            enable_recursive_lookup(spark, table)
        self._spark = spark
        self._table = table
        self._schema = spark.table(table).schema
        self._layout = partition_by
        self._has_registered_partitions = bool(info.partition_by)
        self._folder = Folder(spark, info.location)
        self._receipts = Journal(spark, f"{metadata_dir or info.location}/_receipts")

    def tokens(self) -> list[str]:
        """Return the tokens of all committed appends, sorted."""
        return self._receipts.keys()

    def resume(self, token: str) -> dict[str, Any] | None:
        """Complete the append for ``token`` and return its commit record, or None if it was never committed."""
        commit = self._receipts.get(token)
        if (
            commit
            and commit["staged"]
            and self._folder.exists(f"{_STAGING_DIR}/{commit['staged']}")
        ):
            self._move_in(commit["staged"])
        return commit

    def resume_all(self) -> None:
        """Complete every append that was interrupted after its commit."""
        for token in self.tokens():
            self.resume(token)

    def append(self, token: str, df: DataFrame, **metadata: Any) -> None:
        """Append ``df``, resolving columns by name, unless ``token`` is already committed."""
        if self.resume(token):
            return
        df = conform_by_name(df, self._schema)
        staging_folder = Folder(
            self._spark, self._folder.child(_STAGING_DIR)
        ).new_folder("rows")
        try:
            df.write.partitionBy(*self._layout or ()).parquet(staging_folder.path)
        except Exception:
            staging_folder.remove()
            raise
        self._receipts.put(token, {"staged": staging_folder.name, **metadata})
        self._move_in(staging_folder.name)
        staging_folder.remove()

    def mark(self, token: str) -> None:
        """Commit a token for a step that adds no rows."""
        self._receipts.put(token, {"staged": None})

    def _move_in(self, staging_name: str) -> None:
        if self._layout is None:
            self._folder.move(f"{_STAGING_DIR}/{staging_name}", staging_name)
        else:
            self._merge_folder(f"{_STAGING_DIR}/{staging_name}", ".")
        if self._has_registered_partitions:
            self._spark.catalog.recoverPartitions(self._table)
        self._spark.catalog.refreshTable(self._table)

    def _merge_folder(self, source: str, target: str) -> None:
        for entry in Folder(self._spark, self._folder.child(source)).entries():
            paths = f"{source}/{entry.name}", f"{target}/{entry.name}"
            if entry.is_folder and self._folder.exists(paths[1]):
                self._merge_folder(*paths)
            else:
                self._folder.move(*paths)
