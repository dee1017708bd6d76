"""Helpers for managing Spark sessions, creating local DataFrames and running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tablewright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and catalog come from ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def fork_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with its views and settings; changes to the clone do not affect the original."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if original_settings[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original_settings[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_settings[key])


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Convert a small, possibly empty list of tuples to a DataFrame whose size is known to the optimizer."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Submit one Spark action per item and wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
