"""Maintain a live status table for test cases."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.runtime.scratch import freeing_scratch
from tablewright.streaming.control import (
    RETAINED_VERSIONS,
    micro_batch_id,
    create_checkpointed_writer,
)
from tablewright.suite.outcomes import (
    CASE_KEY,
    aggregate_run_outcomes,
    get_row_outcomes,
)
from tablewright.suite.status import update_case_status, compute_case_status
from tablewright.warehouse.catalog import Warehouse
from tablewright.warehouse.logs import TimeLog
from tablewright.warehouse.versions import VersionedTable


def keep_status_board(
    results: DataFrame, warehouse: Warehouse, table: str, interval: str | None = None
) -> StreamingQuery:
    """Track each test case's last run, last pass and open failures from a stream of result rows.

    All runs are logged alongside the status table to handle cases with late-arriving rows. Replays are
    idempotent: a replayed micro-batch is always treated as late data, and duplicate runs count once.
    """
    outcomes_df = get_row_outcomes(results)
    status_table = VersionedTable(warehouse, table)
    run_log = TimeLog(
        warehouse.spark,
        warehouse.path(f"{table}_runs"),
        outcomes_df.schema.toDDL(),
        CASE_KEY,
        "run_time",
    )

    @freeing_scratch()
    def update_status(batch_df: DataFrame, epoch_id: int) -> None:
        runs_df = run_log.append(aggregate_run_outcomes(batch_df))
        status_df = (
            update_case_status(status_table.read(), runs_df, run_log)
            if status_table.current
            else compute_case_status(runs_df)
        )
        status_table.publish(status_df, micro_batch_id(batch_df, epoch_id))
        status_table.expire(RETAINED_VERSIONS)
        run_log.compact()

    return (
        create_checkpointed_writer(outcomes_df, warehouse, table, interval)
        .foreachBatch(update_status)
        .start()
    )
