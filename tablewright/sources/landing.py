"""Write rows as files from the executors, for exports or to replay archived batches.

Each landed file is named ``%%`` followed by its URL-encoded name, so readers never treat it as a
hidden file, a compressed file or a glob pattern. Names that would exceed file system limits are
replaced by a hash, and the original name is stored in a hidden lookup table in the folder.
"""

import math
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    sha2,
    substr,
    try_url_decode,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from tablewright.operators.joins import skew_join
from tablewright.runtime.files import Folder, resolve_arrow_path, without_wildcards
from tablewright.runtime.shipping import ship_library

# Spark lists the subfolders of a large folder in parallel, one task per subfolder.
FILES_PER_SUBFOLDER = 1000

_NAME_MARKER = "%%"
_MAX_NAME_LENGTH = 200
_LONG_NAMES_FOLDER = "_long_names"


def source_file_name() -> Column:
    """Return the name of a row's source file, decoding the URI escapes that Spark adds."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def land_files(
    df: DataFrame,
    name: Column,
    text: Column,
    folder: str,
    subfolder: Column | None = None,
) -> None:
    """Write one file per row under a safely encoded name, bucketed into numbered folders within ``subfolder``."""
    encoded = url_encode(name)
    for unsafe, escape in {r"\*": "%2A", r"\.(?!xml$)": "%2E"}.items():
        encoded = regexp_replace(encoded, unsafe, escape)
    is_long = length(encoded) > _MAX_NAME_LENGTH
    stored_name = concat(
        lit(_NAME_MARKER),
        when(is_long, concat(lit(_NAME_MARKER), sha2(name, 256))).otherwise(encoded),
    )

    file_count, long_name_count = df.agg(count("*"), count_if(is_long)).first()
    if long_name_count:
        long_names_df = df.where(is_long).select(
            stored_name.alias("file_name"), name.alias("original_name")
        )
        long_names_df.write.mode("append").parquet(
            Folder(df.sparkSession, folder).child(_LONG_NAMES_FOLDER)
        )
    bucket = pmod(
        xxhash64(name), lit(max(1, math.ceil(file_count / FILES_PER_SUBFOLDER)))
    )
    write_files(df, concat_ws("/", lit(subfolder), bucket, stored_name), text, folder)


def with_original_names(df: DataFrame, folder: str) -> DataFrame:
    """Restore the original ``file_name`` of files landed in a folder. Other names are unchanged."""
    stored_name = col("file_name")
    landing_folder = Folder(df.sparkSession, folder)
    decoded = when(
        stored_name.startswith(_NAME_MARKER),
        try_url_decode(substr(stored_name, lit(len(_NAME_MARKER) + 1))),
    )
    if not landing_folder.exists(_LONG_NAMES_FOLDER):
        return df.withColumn("file_name", coalesce(decoded, stored_name))
    reader = df.sparkSession.read.schema("file_name string, original_name string")
    long_names_df = reader.parquet(
        without_wildcards(landing_folder.child(_LONG_NAMES_FOLDER))
    )
    joined_df = skew_join(
        df, long_names_df.distinct(), on="file_name", how="left", unique=True
    )
    return joined_df.withColumn(
        "file_name", coalesce("original_name", decoded, stored_name)
    ).drop("original_name")


def write_files(
    df: DataFrame, relative_path: Column, text: Column, folder: str
) -> None:
    """Write one UTF-8 file per row.

    Each file is written under a hidden temporary name and then renamed, so a partial file is never
    visible to a stream watching the folder, even if a task is retried.
    """
    ship_library(df.sparkSession)
    target = Folder(df.sparkSession, folder)
    target.create()
    root = target.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_arrow_path(root)
        temp_name = f".{uuid.uuid4().hex}"
        created_folders = set()
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                parent = posixpath.dirname(f"{base}/{path}")
                if parent not in created_folders:
                    filesystem.create_dir(parent)
                    created_folders.add(parent)
                with filesystem.open_output_stream(
                    f"{parent}/{temp_name}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(f"{parent}/{temp_name}", f"{base}/{path}")
            yield batch.select(["path"])

    files_df = df.select(
        relative_path.alias("path"), text.cast("binary").alias("content")
    )
    files_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
