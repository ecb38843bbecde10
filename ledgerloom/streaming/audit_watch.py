"""Count runs and failures per step over sliding windows of the audit log stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.controls.audit_trail import FAILED_CONDITION, utc_date
from ledgerloom.operators.frames import summarise, union_all
from ledgerloom.sources.warehouse import Change, Warehouse
from ledgerloom.streaming.revisions import UpsertBatch
from ledgerloom.streaming.sink import warehouse_sink
from ledgerloom.tables import STEP_COUNTS


def count_steps(
    log: DataFrame,
    warehouse: Warehouse,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataStreamWriter:
    """Add each streamed audit row to the counts of every window containing its start time."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        windowed_df = batch_df.selectExpr(
            "*",
            f"window(log_start_time, '{window_duration}', '{slide_duration}').start AS period_start",
        ).selectExpr(
            *STEP_COUNTS.key,
            "1L AS runs",
            f"IF({FAILED_CONDITION}, 1L, 0L) AS failures",
            f"IF({FAILED_CONDITION}, log_start_time, NULL) AS last_failure_time",
            f"trunc({utc_date('period_start')}, 'month') AS month_start",
        )
        upsert = UpsertBatch(warehouse, STEP_COUNTS, _aggregate_counts(windowed_df))
        change.revise(
            STEP_COUNTS, _aggregate_counts(union_all([upsert.stored, upsert.rows]))
        )

    return warehouse_sink(log, warehouse, "stream step counts", process_batch)


def get_failing_steps(warehouse: Warehouse) -> DataFrame:
    """Return the counts for each window and step with at least one recorded failure."""
    return warehouse.read(STEP_COUNTS).filter("failures > 0").drop("month_start")


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return summarise(
        counts,
        [*STEP_COUNTS.key, "month_start"],
        "sum(runs) AS runs",
        "sum(failures) AS failures",
        "max(last_failure_time) AS last_failure_time",
    )
