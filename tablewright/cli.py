"""Run warehouse loads, customer resolution and SQL check suites on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tablewright.customers.resolution import resolve_into_table
from tablewright.plans import (
    customers,
    streams,
    student_feed,
    student_loads,
    student_versions,
    suite_reports,
    suite_runs,
)
from tablewright.runtime.session import build_session
from tablewright.sources.column_list import read_column_list
from tablewright.sources.inbox import stream_deliveries
from tablewright.sources.sql_files import read_sql_files
from tablewright.sources.xml_files import XmlFolder
from tablewright.sources.xml_inference import flatten_records
from tablewright.sources.xml_layouts import load_by_column_lists
from tablewright.streaming.control import (
    RETAINED_VERSIONS,
    finish,
    with_streaming_defaults,
)
from tablewright.streaming.students import ingest_deliveries, upsert_deliveries
from tablewright.students.checked_load import CheckedLoad
from tablewright.students.departments import department_table
from tablewright.students.export import export_roster
from tablewright.students.history import StudentHistory
from tablewright.students.loads import StudentLoader
from tablewright.suite.named import run_named_files, create_values_df
from tablewright.suite.runner import append_suite, run_suite
from tablewright.suite.statements import QuerySession, StatementError, format_error
from tablewright.suite.tables import SuiteTables
from tablewright.suite.validation import validate_files
from tablewright.warehouse.catalog import Warehouse, save_new_table
from tablewright.warehouse.versions import VersionedTable

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[Warehouse, Arguments], DataFrame]

PLANS = {
    name: plan
    for module in (
        student_loads,
        student_feed,
        student_versions,
        customers,
        suite_runs,
        suite_reports,
        streams,
    )
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}


class FaultsFound(Exception):
    """Raised when a command completes but its result fails validation."""

    def __init__(self, message: str, result: DataFrame) -> None:
        super().__init__(message)
        self.result = result


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print the first rows of its result and return the exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    spark_conf = {"spark.sql.warehouse.dir": args.warehouse} if args.warehouse else {}
    spark = spark or build_session(
        f"tablewright {args.command}", spark_conf | dict(args.conf)
    )
    try:
        args.run(_open_warehouse(spark, args), args).show(args.rows, truncate=False)
    except FaultsFound as validation_error:
        validation_error.result.show(args.rows, truncate=False)
        logger.error("%s", validation_error)
        return 1
    except (ValueError, FileNotFoundError, StatementError, PySparkException) as error:
        logger.error("%s", format_error(error))
        return 1
    return 0


def initial_load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Recreate the students table from a full XML roster."""
    return _loader(warehouse, args).initial_load(
        XmlFolder(warehouse.spark, args.roster)
    )


def incremental_load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Merge a folder of XML delta files into the students table as a new version."""
    return _loader(warehouse, args).incremental_load(
        XmlFolder(warehouse.spark, args.delta)
    )


def rebuild(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Publish the roster and any deliveries not yet loaded into the students table."""
    roster = XmlFolder(warehouse.spark, args.roster)
    deliveries = XmlFolder(warehouse.spark, args.inbox)
    return _loader(warehouse, args).rebuild(roster, deliveries)


def checked_load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Merge each delivery and publish the result only if it passes the SQL checks."""
    (checks,) = read_sql_files(warehouse.spark, [args.checks])
    return CheckedLoad(_loader(warehouse, args), checks, args.limit).run(
        XmlFolder(warehouse.spark, args.inbox)
    )


def export(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Write the students table as XML roster files."""
    departments = department_table(warehouse, args.departments, args.department_table)
    _recover(warehouse, args.students)
    return export_roster(
        warehouse, args.students, departments, args.xml, args.quarantine
    )


def state_as_of(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Query the history table for each student's name and department as of a given time."""
    return StudentHistory(warehouse, args.states).as_of(args.time)


def stream_students(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Append or upsert XML deliveries as they arrive, resuming where the last run ended."""
    warehouse = with_streaming_defaults(warehouse)
    file_stream = stream_deliveries(warehouse.spark, args.inbox)
    departments = department_table(warehouse, args.departments, args.department_table)
    start_query = (
        partial(upsert_deliveries, keep=args.keep) if args.merge else ingest_deliveries
    )
    finish(
        start_query(file_stream, departments, warehouse, args.students, args.interval)
    )
    return warehouse.spark.table(warehouse.table_name(args.students))


def flat_load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Flatten XML files with an unknown schema into a new table."""
    records = XmlFolder(warehouse.spark, args.xml).records(args.row_tag)
    column_list = (
        read_column_list(warehouse.spark, args.column_list)
        if args.column_list
        else None
    )
    return save_new_table(
        flatten_records(records, args.row_tag, column_list), args.target
    )


def column_list_load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Flatten XML files with different layouts into a new table, mapping fields to columns by position."""
    column_lists = [
        read_column_list(warehouse.spark, path) for path in args.column_lists
    ]
    files = XmlFolder(warehouse.spark, args.xml)
    return load_by_column_lists(
        files, args.row_tag, column_lists, warehouse, args.target
    )


def resolve_customers(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Resolve each profile's headquarters, ultimate parent and segment into a new table."""
    return resolve_into_table(
        warehouse.spark,
        args.profiles,
        args.entities,
        args.accounts,
        args.details,
        args.target,
    )


def suite_setup(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Create or recreate the suite's result and history tables, keeping their rows."""
    tables = SuiteTables(warehouse, args.results, args.history)
    tables.set_up()
    return tables.describe()


def suite_archive(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Move the current results to the history table."""
    tables = _suite_tables(warehouse, args)
    tables.archive_and_reset()
    return tables.describe().select("table_role", "row_count").distinct()


def suite_run(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Archive the previous results and run SQL check files; any error fails the run."""
    spark = warehouse.spark
    return run_suite(
        _suite_tables(warehouse, args),
        read_sql_files(spark, args.sql),
        QuerySession(spark),
    )


def suite_append(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Archive the previous results and append those of each error-free SQL check file; exit 1 on any error."""
    spark = warehouse.spark
    tables = _suite_tables(warehouse, args)
    outcomes = append_suite(
        tables, read_sql_files(spark, args.sql), QuerySession(spark), args.run_id
    )
    if failed_paths := [outcome.file_path for outcome in outcomes if outcome.error]:
        raise FaultsFound(
            f"not appended: {', '.join(failed_paths)}", spark.table(tables.current)
        )
    return spark.table(tables.current)


def suite_validate(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Validate the statements in SQL check files without running them; exit 1 if any is invalid."""
    spark = warehouse.spark
    report = validate_files(spark, read_sql_files(spark, args.sql), QuerySession(spark))
    if invalid_count := (invalid_df := report.where("status <> 'ok'")).count():
        raise FaultsFound(f"faulty statements: {invalid_count}", invalid_df)
    return report


def named_results(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run SQL files with arbitrary result schemas and summarize each result."""
    spark = warehouse.spark
    views = {
        name: create_values_df(spark, [int(value) for value in values.split(",")])
        for name, values in args.values
    }
    return run_named_files(
        spark, read_sql_files(spark, args.sql), QuerySession(spark, views)
    ).summary()


def show(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Print a table, or one of its versions."""
    spark = warehouse.spark
    name = warehouse.table_name(args.name)
    if args.version is None and spark.catalog.tableExists(name):
        return spark.table(name)
    table = VersionedTable(warehouse, args.name)
    if args.version is not None:
        return table.read(table.version(args.version))
    if table.current:
        return table.read()
    return spark.read.parquet(warehouse.path(args.name), recursiveFileLookup=True)


def switch_version(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Switch a table's current version without rewriting its data."""
    table = VersionedTable(warehouse, args.name)
    table.switch(table.version(args.version))
    return table.read()


def plan(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run any job or report over a dataset folder."""
    result = PLANS[args.name](warehouse.spark, args.data_dir)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return warehouse.spark.read.parquet(args.output)


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    warehouse = Warehouse.open(
        spark,
        args.warehouse or spark.conf.get("spark.sql.warehouse.dir"),
        args.database,
    )
    for name, path in args.table:
        warehouse.ensure_table(name, spark.read.parquet(path).schema, path)
    spark.catalog.setCurrentDatabase(args.database)
    return warehouse


def _recover(warehouse: Warehouse, table: str) -> None:
    """Re-register a table at its last version if it is missing from the catalog, as happens without a metastore."""
    if not warehouse.spark.catalog.tableExists(warehouse.table_name(table)):
        VersionedTable(warehouse, table)


def _loader(warehouse: Warehouse, args: Arguments) -> StudentLoader:
    return StudentLoader(
        warehouse, args.columns, args.departments, args.students, args.department_table
    )


def _suite_tables(warehouse: Warehouse, args: Arguments) -> SuiteTables:
    tables = SuiteTables(warehouse, args.results, args.history)
    tables.ensure()
    return tables


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _key_value_option(metavar: str, help_text: str) -> dict:
    return {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": metavar,
        "help": help_text,
    }


_OPTIONS = {
    "--warehouse": {
        "help": "folder that holds the tables; by default spark.sql.warehouse.dir"
    },
    "--database": {"default": "default", "help": "database of the tables"},
    "--table": _key_value_option(
        "NAME=PATH", "make Parquet files a table first, unless the name exists"
    ),
    "--conf": _key_value_option("KEY=VALUE", "a Spark setting"),
    "--rows": {"type": int, "default": 20, "help": "rows to print"},
    "--roster": {"required": True, "help": "folder of XML files with all students"},
    "--delta": {
        "required": True,
        "help": "folder of XML files with new and changed students",
    },
    "--inbox": {
        "required": True,
        "help": "folder with one batch_no=N subfolder of XML files per delivery",
    },
    "--columns": {
        "required": True,
        "help": "file that names the id, department and name fields, in this order",
    },
    "--departments": {
        "required": True,
        "help": "folder of the comma-delimited department file",
    },
    "--students": {"default": "students", "help": "name of the students table"},
    "--department-table": {
        "default": "department",
        "help": "name of the department table",
    },
    "--merge": {
        "action": "store_true",
        "help": "replace students by id instead of appending",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--keep": {
        "type": int,
        "default": RETAINED_VERSIONS,
        "help": "how many versions of a merged table stay",
    },
    "--checks": {
        "required": True,
        "help": "SQL file whose checks read the candidate as students",
    },
    "--limit": {
        "type": float,
        "default": 2,
        "help": "how many times the first failures a test case may have",
    },
    "--quarantine": {
        "required": True,
        "help": "name of the new table for rows that XML cannot hold",
    },
    "--time": {
        "required": True,
        "type": _instant,
        "help": "ISO date or time; UTC unless it has an offset",
    },
    "--states": {
        "default": "student_history",
        "help": "name of the table with the type-2 history",
    },
    "--column-list": {"help": "file that names the inferred fields by position"},
    "--column-lists": {
        "required": True,
        "nargs": "+",
        "help": "files that name the fields of each layout",
    },
    "--xml": {"required": True, "help": "folder of XML files"},
    "--row-tag": {"required": True, "help": "the element that is one record"},
    "--target": {"required": True, "help": "name of the table to create"},
    "--profiles": {"default": "business_profiles", "help": "table of revenue profiles"},
    "--entities": {
        "default": "legal_entities",
        "help": "table of the company register",
    },
    "--accounts": {
        "default": "named_accounts",
        "help": "table of values set by account managers",
    },
    "--details": {
        "default": "hierarchy_details",
        "help": "table with the segment labels",
    },
    "--results": {
        "default": "regression_suite",
        "help": "name of the table of current results",
    },
    "--history": {
        "default": "regression_suite_history",
        "help": "name of the history table",
    },
    "--sql": {"required": True, "nargs": "+", "help": "folders of SQL files"},
    "--run-id": {
        "required": True,
        "help": "names the run; give the same again to resume it",
    },
    "--values": _key_value_option(
        "NAME=1,2,3", "a view of integers for the statements to read"
    ),
    "--version": {"type": int, "help": "version number, from 0"},
    "--data-dir": {
        "required": True,
        "help": "folder with one <table>.parquet per table",
    },
    "--output": {"help": "new folder to write the whole result to, as Parquet"},
    "name": {"help": "table name"},
    "version": {"type": int, "help": "version number, from 0"},
}
_COMMON_OPTIONS = ("--warehouse", "--database", "--table", "--conf", "--rows")
_STUDENT_OPTIONS = ("--departments", "--students", "--department-table")
_SUITE_OPTIONS = ("--results", "--history")
_COMMANDS: dict[Command, tuple[str, ...]] = {
    initial_load: ("--roster", "--columns", *_STUDENT_OPTIONS),
    incremental_load: ("--delta", "--columns", *_STUDENT_OPTIONS),
    rebuild: ("--roster", "--inbox", "--columns", *_STUDENT_OPTIONS),
    checked_load: ("--inbox", "--columns", "--checks", "--limit", *_STUDENT_OPTIONS),
    export: ("--xml", "--quarantine", *_STUDENT_OPTIONS),
    state_as_of: ("--time", "--states"),
    stream_students: ("--inbox", "--merge", "--keep", "--interval", *_STUDENT_OPTIONS),
    flat_load: ("--xml", "--row-tag", "--target", "--column-list"),
    column_list_load: ("--xml", "--row-tag", "--target", "--column-lists"),
    resolve_customers: (
        "--target",
        "--profiles",
        "--entities",
        "--accounts",
        "--details",
    ),
    suite_setup: _SUITE_OPTIONS,
    suite_archive: _SUITE_OPTIONS,
    suite_run: ("--sql", *_SUITE_OPTIONS),
    suite_append: ("--sql", "--run-id", *_SUITE_OPTIONS),
    suite_validate: ("--sql",),
    named_results: ("--sql", "--values"),
    show: ("name", "--version"),
    switch_version: ("name", "version"),
    plan: ("--data-dir", "--output"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for func, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for option in (*options, *_COMMON_OPTIONS):
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.choices["plan"].add_argument(
        "name", choices=PLANS, metavar="name", help="one of: %(choices)s"
    )
    return parser
