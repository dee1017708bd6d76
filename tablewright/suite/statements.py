"""Convert statements from SQL files to DataFrames, allowing only read-only queries."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime.session import fork_session
from tablewright.sources.sql_files import SqlFile

# Exceptions that an invalid statement can raise during analysis or execution.
STATEMENT_EXCEPTIONS = (PySparkException, Py4JJavaError, ValueError)

_SESSION_CONFIG = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


class NotAQueryError(ValueError):
    """Raised when a statement is a command, such as DDL or DML, rather than a query."""


class StatementError(RuntimeError):
    """Raised when a statement in a SQL file fails."""

    def __init__(self, file: SqlFile, statement_no: int, cause: Exception) -> None:
        super().__init__(
            f"{file.path}, statement {statement_no}: {format_error(cause)}"
        )
        self.file_path = file.path
        self.statement_no = statement_no


class QuerySession:
    """A forked Spark session with additional temp views and ANSI mode enabled, so invalid casts fail."""

    def __init__(
        self, spark: SparkSession, views: Mapping[str, DataFrame] | None = None
    ) -> None:
        self._session = fork_session(spark, _SESSION_CONFIG)
        self._parser = self._session._jsparkSession.sessionState().sqlParser()
        for name, df in (views or {}).items():
            self.add_view(name, df)

    def add_view(self, name: str, df: DataFrame) -> None:
        """Register a DataFrame as a temp view in this session without adding the view to its original session."""
        global_view_name = f"handover_{uuid.uuid4().hex}"
        df.createGlobalTempView(global_view_name)
        try:
            database = self._session.conf.get("spark.sql.globalTempDatabase")
            self._session.table(
                f"{database}.{global_view_name}"
            ).createOrReplaceTempView(name)
        finally:
            self._session.catalog.dropGlobalTempView(global_view_name)

    def add_alias(self, name: str, table: str) -> None:
        """Alias a table with a temp view that reflects the table's state at query time."""
        self._session.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {table}"
        )

    def query(self, statement: str) -> DataFrame:
        """Return the query as a DataFrame, analyzed but not executed. Spark's parser rejects commands first."""
        try:
            self._parser.parseQuery(statement)
        except ParseException:
            self._parser.parsePlan(statement)
            raise NotAQueryError("the statement is a command, not a query") from None
        return self._session.sql(statement)


@contextmanager
def blamed_on(file: SqlFile, statement_no: int) -> Iterator[None]:
    """Wrap statement exceptions raised in the block in a ``StatementError`` with the file and statement number."""
    try:
        yield
    except STATEMENT_EXCEPTIONS as cause:
        raise StatementError(file, statement_no, cause) from cause


def format_error(error: Exception) -> str:
    """Return the first line of an error message, omitting query plans and stack traces."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
