"""Resolve customer profiles as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.customers.resolution import make_profile_resolver
from tablewright.customers.sources import CustomerSources
from tablewright.runtime.session import create_local_dataframe
from tablewright.streaming.control import micro_batch_id, create_checkpointed_writer
from tablewright.warehouse.appends import AppendLog
from tablewright.warehouse.catalog import Warehouse


def start_resolution_stream(
    sources: CustomerSources,
    labels_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Resolve a stream of profiles and append the results exactly once. The other sources are static.

    Each micro-batch is resolved as a batch query, so skewed customer keys can be detected and split.
    """
    spark = warehouse.spark
    resolve = make_profile_resolver(sources, labels_df, keep_loaded_at=True)
    schema = resolve(
        create_local_dataframe(spark, [], sources.profiles.schema.toDDL())
    ).schema
    append_log = AppendLog(spark, warehouse.ensure_table(table, schema))

    def append_batch(batch_df: DataFrame, epoch_id: int) -> None:
        append_log.append(micro_batch_id(batch_df, epoch_id), resolve(batch_df))

    return (
        create_checkpointed_writer(sources.profiles, warehouse, table, interval)
        .foreachBatch(append_batch)
        .start()
    )
