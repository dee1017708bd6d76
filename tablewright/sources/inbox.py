"""The landing directory for XML deliveries: ``<inbox>/batch_no=<N>/``, including any subdirectories.

A file's arrival time is its modification time. A replayed file encodes its original arrival time in
its name, as ``<epoch microseconds>@<name>``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    when,
)

from tablewright.runtime.files import Folder, without_wildcards
from tablewright.runtime.scratch import freeing_scratch, materialize
from tablewright.sources.landing import land_files
from tablewright.sources.listing import LISTING_SCHEMA, list_files
from tablewright.sources.xml_files import batch_folder, source_batch_no
from tablewright.sources.xml_records import read_listed_records

ORIGIN_SCHEMA = "file_name string, batch_no int, arrived_at timestamp"

_REPLAYED_NAME_PATTERN = r"(?s)\A(-?[0-9]{1,18})@(.*)\z"
_MICRO_BATCHES_PER_TASK = 20


def replay_deliveries(deltas_df: DataFrame, inbox_path: str) -> None:
    """Write archived files to the inbox from ``file_name``, ``batch_no``, ``arrived_at`` and ``xml_text`` columns."""
    replayed_name = concat_ws("@", unix_micros("arrived_at"), "file_name")
    land_files(deltas_df, replayed_name, col("xml_text"), inbox_path, batch_folder())


@dataclass(frozen=True)
class Inbox:
    """A landing directory from which a stream ingests new files.

    Discovered files are tracked in a *registry*, a directory with one Parquet manifest per micro-batch.
    The stream reads the registry, so its state grows with the number of micro-batches, not input files.
    """

    spark: SparkSession
    path: str
    files_per_instalment: int

    @freeing_scratch()
    def register_arrivals(self, registry_path: str) -> None:
        """List the inbox and atomically append any new files to the registry."""
        folder = Folder(self.spark, registry_path)
        folder.create()
        # Pick the sequence number before reading the registry, so that only one of two concurrent runs can commit.
        commit_name = f"arrivals_{folder.count('arrivals_*')}"
        listing_df = list_files(self.spark, self.path).drop("content")
        # Hint a sort-merge join to avoid broadcasting the registry, which grows without bound.
        new_df = materialize(
            listing_df.join(
                self._read_register(registry_path).hint("merge"), "path", "left_anti"
            )
        )
        if count := new_df.count():
            manifest_df = new_df.repartition(
                math.ceil(count / (_MICRO_BATCHES_PER_TASK * self.files_per_instalment))
            )
            temp_dir = folder.new_folder("_draft")
            sorted_df = manifest_df.sortWithinPartitions("modificationTime", "path")
            sorted_df.write.option(
                "maxRecordsPerFile", self.files_per_instalment
            ).parquet(temp_dir.path)
            folder.move(temp_dir.name, commit_name)

    def records(self, manifest_path: str, row_tag: str) -> DataFrame:
        """Read the records of the files listed in one manifest, including the ``ORIGIN_SCHEMA`` columns."""
        metadata_cols = {
            "batch_no": source_batch_no(),
            "modified_at": col("_metadata.file_modification_time"),
        }
        return _with_origin(
            read_listed_records(
                self._read_register(manifest_path), self.path, row_tag, metadata_cols
            )
        )

    def _read_register(self, path: str) -> DataFrame:
        return self.spark.read.schema(LISTING_SCHEMA).parquet(
            without_wildcards(path), recursiveFileLookup=True
        )


def stream_deliveries(
    spark: SparkSession, inbox_path: str, files_per_instalment: int = 10_000
) -> Inbox:
    """Return the inbox as a streaming source. New files beyond a micro-batch's limit are deferred to the next."""
    return Inbox(spark, inbox_path, files_per_instalment)


def _with_origin(records_df: DataFrame) -> DataFrame:
    name = col("file_name")
    is_replayed = name.rlike(_REPLAYED_NAME_PATTERN)
    original_time = timestamp_micros(
        regexp_extract(name, _REPLAYED_NAME_PATTERN, 1).cast("bigint")
    )
    return records_df.select(
        when(is_replayed, regexp_extract(name, _REPLAYED_NAME_PATTERN, 2))
        .otherwise(name)
        .alias("file_name"),
        "batch_no",
        when(is_replayed, original_time)
        .otherwise(col("modified_at"))
        .alias("arrived_at"),
        "record_no",
        "record",
    )
