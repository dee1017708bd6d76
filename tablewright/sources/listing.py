"""Distributed file listing and reading on the executors.

Spark's file sources collect the status of every file on the driver. Here a listing is a regular
DataFrame: one set of tasks builds it and another reads the listed files. Spark's binary file source
is used only as a fallback for file systems that Python workers cannot access.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis

from tablewright.runtime.files import Folder, resolve_arrow_path, without_wildcards
from tablewright.runtime.scratch import materialize
from tablewright.runtime.session import create_local_dataframe
from tablewright.runtime.shipping import ship_library
from tablewright.runtime.sizes import stored_bytes

LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint"

# Folders that have not been expanded yet have a null modification time and length.
_ENTRY_SCHEMA = "path string, modified_ms bigint, length bigint"
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 1024 * 1024
_MIN_BYTES_PER_TASK = 1024 * 1024
# The cost of opening a file, expressed as the equivalent number of bytes read and parsed.
_FILE_OPEN_COST_BYTES = 1024


def list_files(
    spark: SparkSession, folder: str, paths: Sequence[str] = ()
) -> DataFrame:
    """Recursively list a folder's non-empty files currently visible to Spark's readers, with ``LISTING_SCHEMA``.

    :param paths: full paths of the files or subfolders to list. Defaults to the whole folder.
    """
    root, paths = Folder(spark, folder).path, paths or [folder]
    if not _opens_in_task(root):
        return _read_binary_files(spark, paths)
    ship_library(spark)
    sources = [Folder(spark, path) for path in paths]
    for source in sources:
        source.require()
    entries_df = create_local_dataframe(
        spark, [(source.path, None, None) for source in sources], _ENTRY_SCHEMA
    )
    entries_df = entries_df.mapInArrow(
        partial(_expand_folders, root=root, to_any_depth=False), _ENTRY_SCHEMA
    )
    # Distribute the first two subfolder levels across tasks; deeper levels are listed by the task that finds them.
    for to_any_depth in (False, True):
        repartitioned_df = entries_df.repartition(spark.sparkContext.defaultParallelism)
        entries_df = repartitioned_df.mapInArrow(
            partial(_expand_folders, root=root, to_any_depth=to_any_depth),
            _ENTRY_SCHEMA,
        )
    files_df = entries_df.select(
        "path", timestamp_millis("modified_ms").alias("modificationTime"), "length"
    )
    return materialize(files_df.where(col("length") > 0))


def with_content(files: DataFrame, folder: str, bytes_per_task: int) -> DataFrame:
    """Add a ``content`` column holding the bytes of each file in a folder's listing."""
    spark = files.sparkSession
    root = Folder(spark, folder).path
    if "content" in files.columns:
        return files.coalesce(
            _compute_task_count(spark, stored_bytes(files), bytes_per_task)
        )
    if not _opens_in_task(root):
        paths = [file.path for file in files.select("path").collect()]
        content_df = (
            _read_binary_files(spark, paths)
            if paths
            else files.withColumn("content", lit(b""))
        )
        return with_content(content_df, folder, bytes_per_task)
    ship_library(spark)
    cost_bytes = files.agg(F.sum(col("length") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    repartitioned_df = files.select("path", "modificationTime", "length").repartition(
        _compute_task_count(spark, cost_bytes, bytes_per_task)
    )
    return repartitioned_df.mapInArrow(
        partial(_read_files, root=root), f"{LISTING_SCHEMA}, content binary"
    )


def _read_binary_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.load(
        list(map(without_wildcards, paths)), "binaryFile", recursiveFileLookup=True
    )


def _compute_task_count(spark: SparkSession, work: int, bytes_per_task: int) -> int:
    """Return the task count for ``work`` bytes: a multiple of the core count, unless tasks would be too small."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(work / (cores * bytes_per_task))
    return max(1, min(cores * waves, math.ceil(work / _MIN_BYTES_PER_TASK)))


def _opens_in_task(root: str) -> bool:
    try:
        filesystem, base = resolve_arrow_path(root)
        return (
            root.endswith(base)
            and filesystem.get_file_info(base).type != fs.FileType.NotFound
        )
    except (OSError, pa.ArrowException):
        return False


def _open(root: str) -> tuple[fs.FileSystem, Callable[[str], str]]:
    """Return a folder's Arrow file system and a function that converts full paths to its path format."""
    filesystem, base = resolve_arrow_path(root)
    scheme = root.removesuffix(base)
    return filesystem, lambda path: path.removeprefix(scheme)


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root: str, to_any_depth: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with the entries it contains."""
    filesystem, to_arrow_path = _open(root)

    def list_entries(path: str, info: fs.FileInfo, expand: bool) -> Iterator[dict]:
        if info.is_file:
            yield {
                "path": path,
                "modified_ms": info.mtime_ns // 1_000_000,
                "length": info.size,
            }
        elif not expand:
            yield {"path": path}
        else:
            for child in filesystem.get_file_info(
                fs.FileSelector(to_arrow_path(path), allow_not_found=True)
            ):
                if not _is_hidden(child.base_name):
                    yield from list_entries(
                        f"{path}/{child.base_name}", child, to_any_depth
                    )

    for batch in batches:
        yield batch.filter(batch["length"].is_valid())
        entries = []
        for path in batch["path"].filter(batch["length"].is_null()).to_pylist():
            for entry in list_entries(
                path, filesystem.get_file_info(to_arrow_path(path)), expand=True
            ):
                entries.append(entry)
                if len(entries) == _ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, batch.schema)
                    entries = []
        yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _read_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, to_arrow_path = _open(root)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for files_read, path in enumerate(batch["path"].to_pylist(), start=1):
            with filesystem.open_input_file(to_arrow_path(path)) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or files_read == batch.num_rows:
                yield batch[files_read - len(contents) : files_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
