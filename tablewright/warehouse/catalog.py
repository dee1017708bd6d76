"""Catalog tables backed by Parquet directories. Hive support is not required."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.functions.names import quote_identifier, quote_literal
from tablewright.runtime.files import Folder
from tablewright.runtime.scratch import scratch_folder

_RECURSIVE_LOOKUP_KEY = "recursiveFileLookup"
_RECURSIVE_LOOKUP_OPTION = f"('{_RECURSIVE_LOOKUP_KEY}' = 'true')"


@dataclass(frozen=True)
class Warehouse:
    """A database and the root directory of its table data."""

    spark: SparkSession
    location: str
    database: str = "default"

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, database: str = "default"
    ) -> "Warehouse":
        """Open the warehouse at ``location``, creating its database there if it does not exist."""
        location = Folder(spark, location).path
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {quote_literal(location)}"
        )
        return cls(spark, location, database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space."""
        folder = scratch_folder(spark, "warehouse")
        return cls.open(spark, folder.path, folder.name)

    def table_name(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"{quote_identifier(self.database)}.{quote_identifier(table)}"

    def path(self, name: str) -> str:
        """Return the path of a table directory or other entry under the warehouse root."""
        return f"{self.location}/{name}"

    def ensure_table(
        self,
        table: str,
        schema: StructType,
        location: str | None = None,
        reads_subfolders: bool = False,
    ) -> str:
        """Create an external table if missing, by default under the warehouse root, and return its qualified name."""
        folder = Folder(self.spark, location or self.path(table))
        if location is None:
            folder.create()
        ddl = _table_definition_ddl(schema, folder.path) + (
            f" OPTIONS {_RECURSIVE_LOOKUP_OPTION}" if reads_subfolders else ""
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table_name(table)} {ddl}")
        return self.table_name(table)


@dataclass(frozen=True)
class TableInfo:
    """A table's storage metadata from the catalog."""

    location: str
    is_external: bool
    is_parquet: bool
    partition_by: tuple[str, ...]
    reads_subfolders: bool


def describe_table(spark: SparkSession, table: str) -> TableInfo:
    """Return a table's storage metadata from the catalog."""
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0]
    )
    options = {
        name.lower(): value.lower()
        for name, value in metadata.get("storage_properties", {}).items()
    }
    return TableInfo(
        location=Folder(spark, metadata["location"]).path,
        is_external=metadata["type"] == "EXTERNAL",
        is_parquet=any(
            "parquet" in metadata.get(key, "").lower()
            for key in ("provider", "serde_library")
        ),
        partition_by=tuple(metadata.get("partition_columns", ())),
        reads_subfolders=options.get(_RECURSIVE_LOOKUP_KEY.lower()) == "true",
    )


def describe_parquet_table(spark: SparkSession, table: str) -> TableInfo:
    """Return a Parquet table's metadata. Raise for other formats, which writing Parquet files would corrupt."""
    info = describe_table(spark, table)
    if not info.is_parquet:
        raise ValueError(f"{table} is not a Parquet table")
    return info


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop an external table if it exists, keeping its data files."""
    if not spark.catalog.tableExists(table):
        return
    if not describe_table(spark, table).is_external:
        raise ValueError(
            f"{table} is a managed table; dropping it would delete its files"
        )
    spark.sql(f"DROP TABLE {table}")


def recreate_table(
    spark: SparkSession, table: str, schema: StructType, location: str
) -> None:
    """Drop the table if it exists and recreate it at ``location``. No files are deleted."""
    drop_table(spark, table)
    spark.sql(f"CREATE TABLE {table} {_table_definition_ddl(schema, location)}")


def enable_recursive_lookup(spark: SparkSession, table: str) -> None:
    """Configure an unpartitioned table to also read files in its subdirectories."""
    spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES {_RECURSIVE_LOOKUP_OPTION}")
    spark.catalog.refreshTable(table)


def get_missing_columns(
    spark: SparkSession, table: str, schema: StructType
) -> StructType:
    """Return the fields of ``schema`` missing from the table. Raise if an existing column has a different type."""
    existing_types = {name.lower(): dtype for name, dtype in spark.table(table).dtypes}
    for field in schema:
        if (dtype := field.dataType.simpleString()) != existing_types.get(
            field.name.lower(), dtype
        ):
            raise ValueError(
                f"{field.name} is {existing_types[field.name.lower()]} in {table}, not {dtype}"
            )
    return StructType(
        [field for field in schema if field.name.lower() not in existing_types]
    )


def set_table_location(
    spark: SparkSession, table: str, schema: StructType, location: str
) -> None:
    """Point the table at ``location``. Readers switch over in a single catalog operation.

    The table is never dropped, so it keeps all its columns; those missing from the files read as
    null. Partitions are not registered, since Spark discovers and prunes them by directory name.
    """
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} {_table_definition_ddl(schema, location)}")
        return
    if missing_columns := get_missing_columns(spark, table, schema):
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_columns_ddl(missing_columns)})")
    spark.sql(f"ALTER TABLE {table} SET LOCATION {quote_literal(location)}")


def save_new_table(df: DataFrame, table: str) -> DataFrame:
    """Save ``df`` as a new table and read it back. Raise if the table already exists."""
    require_new_table(df.sparkSession, table)
    df.write.format("parquet").mode("errorifexists").saveAsTable(table)
    return df.sparkSession.table(table)


def require_new_table(spark: SparkSession, table: str) -> None:
    """Raise ``ValueError`` if the table name is empty or the table already exists."""
    if not table.rpartition(".")[2].strip("` "):
        raise ValueError("the target table needs a name")
    if spark.catalog.tableExists(table):
        raise ValueError(f"the target table {table} already exists")


def _table_definition_ddl(schema: StructType, location: str) -> str:
    return f"({_columns_ddl(schema)}) USING parquet LOCATION {quote_literal(location)}"


def _columns_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()
