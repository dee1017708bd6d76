"""Helpers for configuring and running streams and identifying their micro-batches."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewright.runtime.files import Folder
from tablewright.runtime.session import fork_session
from tablewright.warehouse.catalog import Warehouse

# Tables maintained by a stream need old versions only for readers that are still using them.
RETAINED_VERSIONS = 10

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def with_streaming_defaults(warehouse: Warehouse) -> Warehouse:
    """Return a copy of the warehouse with a forked session that uses streaming defaults for unset configs."""
    spark = warehouse.spark
    defaults = {
        # Use RocksDB because state never expires and can exceed the heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Batches consist of many small files, and by default Spark packs only a few dozen into a task.
        "spark.sql.files.openCostInBytes": "256k",
        # Avoid launching a separate listing task for every new file in a micro-batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    if Folder(spark, warehouse.location).path.startswith("file:"):
        # A plain rename is atomic on a mounted disk, and the default manager spawns subprocesses for each rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_MANAGER
        )
    settings = {name: spark.conf.get(name, value) for name, value in defaults.items()}
    return replace(warehouse, spark=fork_session(spark, settings))


def checkpoint_location(warehouse: Warehouse, table: str) -> str:
    """Return the checkpoint path of the stream that writes to a table."""
    return warehouse.path(f"_progress/{table}")


def create_checkpointed_writer(
    df: DataFrame, warehouse: Warehouse, table: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints alongside its table, so it resumes after a restart.

    :param interval: the trigger interval, such as ``"1 minute"``. If None, the stream processes all
        available input and then stops.
    """
    writer = df.writeStream.option(
        "checkpointLocation", checkpoint_location(warehouse, table)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def micro_batch_id(batch_df: DataFrame, epoch_id: int) -> str:
    """Return a micro-batch ID that is stable across replays and unique across streams."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{epoch_id}"


def finish(query: StreamingQuery) -> None:
    """Wait for a streaming query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
