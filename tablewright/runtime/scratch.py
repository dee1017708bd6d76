"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import functools
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime.files import Folder, OwnFolder
from tablewright.runtime.session import using_settings
from tablewright.runtime.sizes import has_explode, is_small

Arguments = ParamSpec("Arguments")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_pending_cleanup: ContextVar[list[OwnFolder] | None] = ContextVar(
    "to_remove", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """A fresh folder under ``<spark.checkpoint.dir>/tablewright/<application id>``."""
    return Folder(
        spark, f"{_shared_root(spark)}/tablewright/{spark.sparkContext.applicationId}"
    ).new_folder(prefix)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage and making its size known."""
    return _write_to_scratch(df, partition_by, _pending_cleanup.get())


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that will be read several times, unless recomputing it is cheaper."""
    return df if is_small(df) and not has_explode(df) else materialize(df)


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch data of DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """On exit, delete the data materialized in a block or function. Use for jobs that save their result elsewhere."""
    folders: list[OwnFolder] = []
    token = _pending_cleanup.set(folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in folders:
            folder.remove()


def leaving_only_result(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a multi-step job to materialize its result and delete its intermediate scratch data."""

    @functools.wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_cleanup_folders = _pending_cleanup.get()
        with freeing_scratch():
            return _write_to_scratch(job(*args, **kwargs), (), outer_cleanup_folders)

    return wrapper


def _write_to_scratch(
    df: DataFrame, partition_by: Sequence[str], cleanup_folders: list[OwnFolder] | None
) -> DataFrame:
    spark = df.sparkSession
    folder = scratch_folder(spark, "rows")
    if cleanup_folders is not None:
        cleanup_folders.append(folder)
    writer = df.write.partitionBy(*partition_by).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    # Shuffle files are not needed after the write, but would otherwise remain until garbage collection.
    with using_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        writer.parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_root()


@functools.cache
def _local_root() -> str:
    """Return the temporary scratch root used in local mode when no checkpoint directory is set."""
    temp_dir = tempfile.mkdtemp(prefix="tablewright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
