"""Run a job on each micro-batch of files that land in an inbox."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tablewright.runtime.files import Folder, without_wildcards
from tablewright.sources.inbox import Inbox
from tablewright.streaming.control import (
    micro_batch_id,
    checkpoint_location,
    create_checkpointed_writer,
)
from tablewright.warehouse.catalog import Warehouse

_MANIFEST_FOLDER = "register"


def start_inbox_stream(
    inbox: Inbox,
    job: Callable[[str, str], None],
    warehouse: Warehouse,
    table: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a checkpointed stream that calls ``job`` with each micro-batch's manifest path and ID.

    The manifest path can be passed to ``Inbox.records``. The inbox is scanned for new files before the
    stream starts and, if ``interval`` is set, whenever no manifest is pending.
    """
    spark = warehouse.spark
    checkpoint = Folder(warehouse.spark, checkpoint_location(warehouse, table))
    if checkpoint.exists("offsets") and not checkpoint.exists(_MANIFEST_FOLDER):
        raise ValueError(
            f"{checkpoint.path} has no register of files, so resuming would take them all again"
        )
    manifest_folder = checkpoint.child(_MANIFEST_FOLDER)
    inbox.register_arrivals(manifest_folder)
    manifests_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        # The default maxFileAge would skip manifests more than a week older than the newest one.
        .options(maxFilesPerTrigger=1, maxFileAge="36500d", recursiveFileLookup=True)
        .load(without_wildcards(manifest_folder))
        .select("path")
    )
    if interval:
        # This rate source emits no rows, but triggers micro-batches when there are no new manifests.
        heartbeat_df = (
            spark.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
            .where(col("value") < 0)
        )
        manifests_df = manifests_df.union(
            heartbeat_df.select(col("value").cast("string"))
        )

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        if manifests := batch_df.collect():
            (manifest,) = manifests
            job(manifest.path, micro_batch_id(batch_df, epoch_id))
        else:
            inbox.register_arrivals(manifest_folder)

    return (
        create_checkpointed_writer(manifests_df, warehouse, table, interval)
        .foreachBatch(process_batch)
        .start()
    )
