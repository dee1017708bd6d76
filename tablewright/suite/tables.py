"""Manage the table of current check results and the history table they are archived to."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, element_at, inline, lit, split, struct
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tablewright.operators.stack import conform_by_position, union_all
from tablewright.runtime.files import Folder
from tablewright.runtime.session import create_local_dataframe
from tablewright.sources.landing import source_file_name
from tablewright.suite.compaction import COMPACTION_COLUMNS, by_day, is_compacted
from tablewright.warehouse.appends import AppendLog
from tablewright.warehouse.catalog import Warehouse, describe_table, drop_table
from tablewright.warehouse.journal import format_sequence_key
from tablewright.warehouse.versions import VersionedTable

# Schema shared by both tables and by every check result.
RESULT_SCHEMA = StructType(
    [
        StructField("test_case_id", StringType()),
        StructField("test_scenario", StringType()),
        StructField("records_count", IntegerType()),
        StructField("expected_result", StringType()),
        StructField("test_result", StringType()),
        StructField("run_time", TimestampType()),
    ]
)


@dataclass(frozen=True)
class SuiteTables:
    """The current and history tables of a test suite."""

    warehouse: Warehouse
    current_table: str = "regression_suite"
    history_table: str = "regression_suite_history"

    @property
    def current(self) -> str:
        """The qualified name of the table with the latest results."""
        return self.warehouse.table_name(self.current_table)

    @property
    def history(self) -> str:
        """The qualified name of the table with all archived results."""
        return self.warehouse.table_name(self.history_table)

    def set_up(self) -> None:
        """Create or recreate both tables at their warehouse locations, preserving existing data."""
        for table_name in (self.current, self.history):
            drop_table(self.warehouse.spark, table_name)
        self.ensure()

    def ensure(self) -> None:
        """Create each table if it is missing from the catalog. A compacted history is restored at its last version."""
        self.warehouse.ensure_table(
            self.current_table, RESULT_SCHEMA, reads_subfolders=True
        )
        if (
            not self.warehouse.spark.catalog.tableExists(self.history)
            and not self.history_versions().current
        ):
            self.warehouse.ensure_table(self.history_table, RESULT_SCHEMA)

    def history_versions(self) -> VersionedTable:
        """Return the history as a ``VersionedTable``, as required by ``compact_history``."""
        return VersionedTable(self.warehouse, self.history_table)

    def archive_and_reset(self) -> None:
        """Archive and then truncate the current table. Safe to rerun after an interruption at any point."""
        spark = self.warehouse.spark
        self.archive()
        create_local_dataframe(
            spark, [], spark.table(self.current).schema.toDDL()
        ).write.insertInto(self.current, overwrite=True)

    def archive(self) -> None:
        """Append unarchived rows from the current table to the history, matching columns by position.

        Duplicate rows are allowed, so row values cannot identify what was archived. Instead, each append log
        entry lists the current table's files and appended folders, and those in the latest entry are skipped.
        """
        spark = self.warehouse.spark
        history = spark.table(self.history)
        date_partition_columns = (
            self.history_versions().current.partition_by
            if is_compacted(history)
            else []
        )
        partition_columns = (
            date_partition_columns or describe_table(spark, self.history).partition_by
        )
        log = AppendLog(
            spark,
            self.history,
            self.warehouse.path(self.history_table),
            partition_columns,
        )
        tokens = log.tokens()
        archived_files = log.resume(tokens[-1])["files"] if tokens else {}
        current_files = self._current_files()
        if new_files := [
            name
            for name, fingerprint in current_files.items()
            if archived_files.get(name) != fingerprint
        ]:
            spark.catalog.refreshTable(self.current)
            df = spark.table(self.current)
            if len(new_files) < len(current_files):
                folder_name = element_at(split("_metadata.file_path", "/"), -2)
                df = df.where(
                    source_file_name().isin(new_files) | folder_name.isin(new_files)
                )
            df = conform_by_position(df, history.drop(*COMPACTION_COLUMNS).schema)
            log.append(
                format_sequence_key(len(tokens)),
                by_day(df) if date_partition_columns else df.to(history.schema),
                files=current_files,
            )

    def rows(self) -> DataFrame:
        """Return the union of both tables, with a ``table_role`` column identifying each row's source."""
        return union_all(
            df.select(lit(role).alias("table_role"), "*")
            for role, df in self._by_role().items()
        )

    def describe(self) -> DataFrame:
        """Return one row per table and column, with its catalog metadata and the table's row count."""

        def describe_columns(role: str, df: DataFrame) -> DataFrame:
            columns = [
                struct(lit(column_no), lit(name.lower()), lit(data_type))
                for column_no, (name, data_type) in enumerate(df.dtypes, start=1)
            ]
            count_df = df.agg(count("*").alias("row_count"))
            return count_df.select(lit(role), inline(array(*columns)), "row_count")

        metadata_df = union_all(
            describe_columns(role, df) for role, df in self._by_role().items()
        )
        return metadata_df.toDF(
            "table_role", "column_no", "column_name", "data_type", "row_count"
        )

    def _current_files(self) -> dict[str, list[int]]:
        """Finish interrupted appends, then list the current table's folders and files (with size and modification time)."""
        spark = self.warehouse.spark
        AppendLog(spark, self.current).resume_all()
        entries = Folder(spark, describe_table(spark, self.current).location).entries()
        return {
            entry.name: [] if entry.is_folder else [entry.size, entry.modified]
            for entry in entries
        }

    def _by_role(self) -> dict[str, DataFrame]:
        spark = self.warehouse.spark
        return {
            "current": spark.table(self.current),
            "history": spark.table(self.history),
        }
