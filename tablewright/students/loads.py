"""Load XML files into the students table."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewright.operators.merge import upsert
from tablewright.runtime.scratch import freeing_scratch, materialize
from tablewright.sources.column_list import read_column_list
from tablewright.sources.xml_files import XmlFiles
from tablewright.students.deliveries import merge_delivery, get_latest_batch
from tablewright.students.departments import department_table
from tablewright.students.records import KEY, ROW_TAG, build_student_rows
from tablewright.warehouse.catalog import Warehouse, recreate_table
from tablewright.warehouse.versions import Version, VersionedTable

ROSTER_BATCH = "roster"


@dataclass(frozen=True)
class StudentLoader:
    """Runs full and incremental loads of a students table using shared reference files and tables."""

    warehouse: Warehouse
    column_list_path: str
    department_folder: str
    table: str = "students"
    department_table: str = "department"

    def read(self, files: XmlFiles, batches: Sequence[int] = ()) -> DataFrame:
        """Read student rows from all files, or only from the given batches with a ``batch_no`` column."""
        column_list = read_column_list(self.warehouse.spark, self.column_list_path)
        departments = department_table(
            self.warehouse, self.department_folder, self.department_table
        )
        records = files.records(ROW_TAG, batches)
        return build_student_rows(
            records, departments, column_list, keep=["batch_no"] if batches else []
        )

    def open_table(self) -> VersionedTable:
        """Return the students table as a ``VersionedTable``."""
        return VersionedTable(self.warehouse, self.table)

    @freeing_scratch()
    def initial_load(self, roster: XmlFiles) -> DataFrame:
        """Recreate the table at its location and overwrite it with a full roster. Later versions are preserved."""
        roster_df = self.read(roster)
        table_name = self.warehouse.table_name(self.table)
        recreate_table(
            self.warehouse.spark,
            table_name,
            roster_df.schema,
            self.warehouse.path(self.table),
        )
        roster_df.write.insertInto(table_name, overwrite=True)
        return self.open_table().read()

    @freeing_scratch()
    def incremental_load(self, delta: XmlFiles) -> DataFrame:
        """Upsert a delta, replacing all rows of each student it contains, and publish a new version.

        The department lookup runs first, so a record with an unknown department replaces nothing.
        """
        table = self.open_table()
        return table.publish(upsert(table.read(), materialize(self.read(delta)), KEY))

    @freeing_scratch()
    def rebuild(self, roster: XmlFiles, deliveries: XmlFiles) -> DataFrame:
        """Publish one version for the roster, then one per delivery in ascending batch order.

        Each row records its source ``batch_no``. Rerunning after an interruption or when new
        deliveries arrive processes only the pending batches.
        """
        table = self.open_table()
        for version in self.rebuild_steps(table, roster, deliveries):
            table.switch(version)
        return table.read()

    def rebuild_steps(
        self, table: VersionedTable, roster: XmlFiles, deliveries: XmlFiles
    ) -> Iterator[Version]:
        """Write and yield each pending version. The caller must switch to it before requesting the next."""
        if not table.has_applied(ROSTER_BATCH):
            roster_df = self.read(roster).withColumn("batch_no", lit(None).cast("int"))
            yield table.unpublished(ROSTER_BATCH) or table.write(
                roster_df, ROSTER_BATCH
            )
        processed = {
            *table.withdrawn_batches(),
            *(version.batch for version in table.lineage()),
        }
        pending = [
            batch_no for batch_no in deliveries.batches() if batch_no not in processed
        ]
        if (
            pending
            and (latest_batch := get_latest_batch(table)) is not None
            and pending[0] < latest_batch
        ):
            raise ValueError(
                f"batch {pending[0]} is not in {self.table}, but the newer batch {latest_batch} is"
            )
        if pending and (unpublished_version := table.unpublished(pending[0])):
            yield unpublished_version
            del pending[0]
        if not pending:
            return
        parsed_df = materialize(
            self.read(deliveries, pending), partition_by=["batch_no"]
        )
        for batch_no in pending:
            yield table.write(
                merge_delivery(table.read(), parsed_df, batch_no), batch_no
            )
