"""Stage a dataset as the input directories and catalog tables used by the jobs."""

import hashlib
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.runtime.files import Folder
from tablewright.runtime.session import run_concurrently
from tablewright.runtime.sizes import collect_bounded
from tablewright.sources.column_list import parse_column_list
from tablewright.sources.dataset import read_table, table_path, table_schema
from tablewright.sources.landing import land_files
from tablewright.sources.sql_files import MAX_SQL_FILES, SqlFile, read_sql_files
from tablewright.sources.xml_files import XmlFolder, batch_folder
from tablewright.streaming.control import with_streaming_defaults
from tablewright.students.departments import parse_departments
from tablewright.students.loads import StudentLoader
from tablewright.suite.tables import SuiteTables
from tablewright.warehouse.catalog import Warehouse
from tablewright.warehouse.versions import VersionedTable

COLUMN_LIST_FILE = "columns/student.txt"


def read_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the dataset's department lookup table."""
    return parse_departments(read_table(spark, data_dir, "department_lines"))


def read_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the students table, its change feed and the department lookup table."""
    students = read_table(spark, data_dir, "students")
    changes = read_table(spark, data_dir, "student_changes")
    return students, changes, read_departments(spark, data_dir)


def read_student_column_list(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the student column names from the dataset's column list file."""
    return parse_column_list(_read_job_file(spark, data_dir, COLUMN_LIST_FILE))


class StagingWarehouse:
    """A scratch warehouse populated from a single dataset."""

    def __init__(
        self, spark: SparkSession, data_dir: str, streaming: bool = False
    ) -> None:
        warehouse = Warehouse.scratch(spark)
        self.warehouse = with_streaming_defaults(warehouse) if streaming else warehouse
        self.spark = self.warehouse.spark
        self.data_dir = data_dir

    def read(self, table: str) -> DataFrame:
        """Read a table from the dataset."""
        return read_table(self.spark, self.data_dir, table)

    def register(self, table: str) -> str:
        """Register a dataset table in the catalog without copying its data, and return its catalog name."""
        return self.warehouse.ensure_table(
            table, table_schema(table), table_path(self.data_dir, table)
        )

    def versioned(self, table: str) -> VersionedTable:
        """Return a versioned table with the dataset table as version 0 and later versions in the warehouse."""
        self.register(table)
        return VersionedTable(self.warehouse, table)

    def department_folder(self) -> str:
        """Stage the department file and return its directory path."""
        folder = self.warehouse.path("department")
        self.read("department_lines").select("line_text").write.text(folder)
        return folder

    def roster(self) -> XmlFolder:
        """Stage the student roster XML files and return their directory."""
        return self._xml_folder("student_exports", "roster")

    def deliveries(self) -> XmlFolder:
        """Stage the XML delta files for all batches and return their root directory."""
        return self._xml_folder("student_deltas", "inbox", batch_folder())

    def column_list_file(self) -> str:
        """Stage the student column list file and return its path."""
        return self.text_file(
            COLUMN_LIST_FILE,
            _read_job_file(self.spark, self.data_dir, COLUMN_LIST_FILE),
        )

    def text_file(self, name: str, text: str) -> str:
        """Write a small text file to the warehouse and return its path."""
        folder = Folder(self.spark, self.warehouse.location)
        folder.write_text(name, text)
        return folder.child(name)

    def student_loader(self) -> StudentLoader:
        """Create a loader configured with the dataset's column list and department file."""
        return StudentLoader(
            self.warehouse, self.column_list_file(), self.department_folder()
        )

    def sql_files(self, condition: Column) -> list[SqlFile]:
        """Stage the job files matching ``condition`` and read them back, sorted by original path."""
        folder = Folder(self.spark, self.warehouse.path("sql"))
        original_paths = {}
        folder.create()
        for row in collect_bounded(
            self.read("job_files").where(condition), MAX_SQL_FILES, "SQL files"
        ):
            staged_name = f"{hashlib.sha256(row.file_path.encode()).hexdigest()}.sql"
            folder.write_text(staged_name, row.file_text)
            original_paths[f"sql/{staged_name}"] = row.file_path
        files = (
            replace(file, path=original_paths[file.path])
            for file in read_sql_files(self.spark, [folder.path])
        )
        return sorted(files, key=lambda file: file.path)

    def suite_tables(self) -> SuiteTables:
        """Copy the dataset's test results to the suite table locations without registering them in the catalog."""
        tables = SuiteTables(self.warehouse)
        target_paths = {
            "suite_results": self.warehouse.path(tables.current_table),
            "suite_history": self.warehouse.path(tables.history_table),
        }
        run_concurrently(
            self.spark,
            lambda table: self.read(table).write.parquet(target_paths[table]),
            target_paths,
        )
        return tables

    def _xml_folder(
        self, table: str, name: str, subfolder: Column | None = None
    ) -> XmlFolder:
        folder = XmlFolder(self.spark, self.warehouse.path(name))
        land_files(
            self.read(table), col("file_name"), col("xml_text"), folder.path, subfolder
        )
        return folder


def _read_job_file(spark: SparkSession, data_dir: str, path: str) -> str:
    row = (
        read_table(spark, data_dir, "job_files").where(col("file_path") == path).first()
    )
    if row is None:
        raise FileNotFoundError(f"the job files have no {path}")
    return row.file_text
