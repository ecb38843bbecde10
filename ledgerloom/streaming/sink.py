"""A streaming sink that applies each micro-batch to the warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.errors import LedgerError
from ledgerloom.plans.audit import audit_step
from ledgerloom.sources.scratch import staging_scope
from ledgerloom.sources.warehouse import Change, Warehouse


def warehouse_sink(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[Change, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` for each micro-batch.

    The caller sets the trigger and starts the query. Each batch's writes are committed atomically
    with its batch ID. Spark replays the last batch after a restart, and the stored ID is used to
    skip it if it was already committed.
    """
    checkpoint_path = f"{warehouse.location}/_streams/{job.replace(' ', '_')}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = warehouse.progress(job)
        if last_batch_id is not None and batch_id < last_batch_id:
            raise LedgerError(
                f"{checkpoint_path} is behind the warehouse, which has batch {last_batch_id}"
            )
        if batch_id != last_batch_id:
            with audit_step(warehouse, job) as change, staging_scope():
                process_batch(change, batch_df)
                change.record_progress(job, batch_id)

    return stream.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", checkpoint_path
    )


def process_available_batches(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop the query."""
    writer.trigger(availableNow=True).start().awaitTermination()
