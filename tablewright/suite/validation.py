"""Validate a suite against the current tables without executing it."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime.session import create_local_dataframe, run_concurrently
from tablewright.sources.sql_files import SqlFile
from tablewright.suite.statements import (
    STATEMENT_EXCEPTIONS,
    NotAQueryError,
    QuerySession,
    format_error,
)
from tablewright.suite.tables import RESULT_SCHEMA

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = "file_path string, statement_no int, status string, column_count int, error string, file_ok boolean"


class _ValidationResult(NamedTuple):
    status: str
    column_count: int | None
    error: str | None


def validate_files(
    spark: SparkSession, files: Sequence[SqlFile], session: QuerySession
) -> DataFrame:
    """Return one row per statement with its status ('not_query', 'invalid', 'wrong_columns' or 'ok') and ``error``.

    Statements are only parsed and analysed, so data-dependent runtime errors are not detected.
    """

    def validate_file(file: SqlFile) -> list[tuple]:
        results = dict(
            enumerate(
                (
                    _validate_statement(statement, session)
                    for statement in file.statements
                ),
                start=1,
            )
        )
        errors = {
            statement_no: result.error
            for statement_no, result in results.items()
            if result.status != "ok"
        }
        for statement_no, error in errors.items():
            logger.warning("%s, statement %d: %s", file.path, statement_no, error)
        return [
            (file.path, statement_no, *result, not errors)
            for statement_no, result in results.items()
        ]

    rows_per_file = run_concurrently(spark, validate_file, files)
    return create_local_dataframe(
        spark, (row for rows in rows_per_file for row in rows), _REPORT_SCHEMA
    )


def _validate_statement(statement: str, session: QuerySession) -> _ValidationResult:
    try:
        column_count = len(session.query(statement).columns)
    except NotAQueryError as error:
        return _ValidationResult("not_query", None, format_error(error))
    except STATEMENT_EXCEPTIONS as error:
        return _ValidationResult("invalid", None, format_error(error))
    if column_count != len(RESULT_SCHEMA):
        return _ValidationResult(
            "wrong_columns",
            column_count,
            f"the result has {column_count} columns instead of {len(RESULT_SCHEMA)}",
        )
    return _ValidationResult("ok", column_count, None)
