"""Queries that run a streaming job over a full table in micro-batches and return its final state."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.marts.books import Books
from ledgerloom.queries.workspace import QUARTER, Workspace
from ledgerloom.streaming.audit_watch import count_steps, get_failing_steps
from ledgerloom.streaming.ingest import (
    TRACKED_SNAPSHOTS,
    ingest_postings,
    merge_snapshots,
)
from ledgerloom.streaming.marts import (
    ClosingBalances,
    DerivedMart,
    MonthlyTurnover,
    stream_postings_to_marts,
)
from ledgerloom.streaming.sink import process_available_batches
from ledgerloom.tables import AUDIT_LOG, POSTINGS, SNAPSHOTS, TURNOVER


def stream_posting_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest postings from incoming extract files, dropping invalid rows and duplicates."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse(())
    process_available_batches(
        ingest_postings(warehouse, *workspace.arriving_extract(POSTINGS))
    )
    return warehouse.read(POSTINGS)


def stream_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming balance files into the snapshots. Arrival order does not affect the result."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse((SNAPSHOTS,))
    process_available_batches(
        merge_snapshots(warehouse, *workspace.arriving_extract(SNAPSHOTS))
    )
    return warehouse.read(TRACKED_SNAPSHOTS)


def stream_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the turnover mart from the postings stream."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse()
    process_available_batches(
        stream_postings_to_marts(workspace.replay(POSTINGS), warehouse)
    )
    return warehouse.read(TURNOVER)


def stream_account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each account's quarter-end balance from the postings stream."""
    return _run_derived_mart_stream(spark, data_dir, ClosingBalances)


def stream_form_101_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the trial balance's month-to-date turnover from the postings stream."""
    return _run_derived_mart_stream(spark, data_dir, MonthlyTurnover)


def stream_audit_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a step failed."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse(())
    process_available_batches(count_steps(workspace.replay(AUDIT_LOG), warehouse))
    return get_failing_steps(warehouse)


def _run_derived_mart_stream(
    spark: SparkSession, data_dir: str, mart_factory: Callable[[Books], DerivedMart]
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse()
    mart = mart_factory(Books(warehouse, QUARTER))
    process_available_batches(
        stream_postings_to_marts(workspace.replay(POSTINGS), warehouse, [mart])
    )
    return warehouse.read(mart.table)
