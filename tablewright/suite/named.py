"""Run SQL files with arbitrary result schemas and store the results for lookup by file name."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import NumericType, StringType, StructField

from tablewright.operators.stack import union_all
from tablewright.runtime.scratch import scratch_folder
from tablewright.runtime.session import create_local_dataframe, run_concurrently
from tablewright.sources.sql_files import SqlFile
from tablewright.suite.statements import QuerySession, blamed_on

_SUMMARY_SCHEMA = """
    file_path string, result_name string, statement_no int, column_no int, column_name string,
    row_count bigint, filled_count bigint, max_value string"""


@dataclass(frozen=True)
class NamedResult:
    """The materialized result of one SQL statement."""

    file: SqlFile
    statement_no: int
    rows: DataFrame


@dataclass(frozen=True)
class NamedResults:
    """All results of a run, in file and statement order."""

    spark: SparkSession
    results: list[NamedResult]

    def __getitem__(self, name: str) -> list[DataFrame]:
        """Return the results of all files whose path or stem (the name before the first dot) equals ``name``."""
        matches = [
            result.rows
            for result in self.results
            if name in (result.file.path, result.file.stem)
        ]
        if not matches:
            raise KeyError(name)
        return matches

    def summary(self) -> DataFrame:
        """Return one row per column of each result, with its row count, non-null count and maximum value."""
        return union_all(
            [
                create_local_dataframe(self.spark, [], _SUMMARY_SCHEMA),
                *map(_summarize_result, self.results),
            ]
        )


def run_named_files(
    spark: SparkSession, files: Sequence[SqlFile], session: QuerySession
) -> NamedResults:
    """Run all statements concurrently and materialize their results, blocking until all have finished."""

    def run_statement(task: tuple[SqlFile, int]) -> NamedResult:
        file, statement_no = task
        path = scratch_folder(spark, "result").path
        with blamed_on(file, statement_no):
            result_df = session.query(file.statements[statement_no - 1])
            renamed_df = _rename_columns_by_position(result_df)
            renamed_df.write.parquet(path)
        return NamedResult(
            file,
            statement_no,
            spark.read.schema(renamed_df.schema).parquet(path).toDF(*result_df.columns),
        )

    tasks = [
        (file, statement_no)
        for file in files
        for statement_no in range(1, len(file.statements) + 1)
    ]
    return NamedResults(spark, run_concurrently(spark, run_statement, tasks))


def create_values_df(spark: SparkSession, values: Sequence[int]) -> DataFrame:
    """Create a DataFrame of integers with a single ``value`` column, for use as a view."""
    return create_local_dataframe(spark, zip(values), "value int")


def _summarize_result(result: NamedResult) -> DataFrame:
    df = _rename_columns_by_position(result.rows)
    column_stats = [
        struct(
            lit(column_no),
            lit(name),
            count("*"),
            count(field.name),
            _max_as_string(df, field),
        )
        for column_no, (name, field) in enumerate(
            zip(result.rows.columns, df.schema, strict=True), start=1
        )
    ]
    metadata_columns = map(
        lit, (result.file.path, result.file.stem, result.statement_no)
    )
    return df.agg(array(*column_stats).alias("columns")).select(
        *metadata_columns, inline("columns")
    )


def _max_as_string(df: DataFrame, field: StructField) -> Column:
    """Aggregate a column to its maximum as a string. Non-orderable types, such as maps, are compared as strings."""
    if not isinstance(field.dataType, (NumericType, StringType)):
        try:
            df.select(F.max(field.name))
        except AnalysisException:
            return F.max(col(field.name).cast("string"))
    return F.max(field.name).cast("string")


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, etc., since a query result may have duplicate column names."""
    return df.toDF(*(f"c{position}" for position in range(len(df.columns))))
