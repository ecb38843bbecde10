"""Ingest extract files as they arrive in a landing directory."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.operators.frames import union_all
from ledgerloom.operators.merge import filter_new_keys, latest_per_key
from ledgerloom.operators.validation import deduplicate_rows
from ledgerloom.plans.load import quarantine_bad_rows
from ledgerloom.sources.extracts import ValidatedExtract
from ledgerloom.sources.filesystem import Location
from ledgerloom.sources.text_files import FolderText, stream_lines
from ledgerloom.sources.warehouse import Change, Warehouse
from ledgerloom.streaming.revisions import UpsertBatch
from ledgerloom.streaming.sink import warehouse_sink
from ledgerloom.tables import POSTINGS, SNAPSHOTS, Field, Table

# The snapshot table plus each row's source line number, which is null for pre-existing rows.
TRACKED_SNAPSHOTS = replace(
    SNAPSHOTS, fields=(*SNAPSHOTS.fields, Field("source_line_no", "bigint"))
)


def ingest_postings(
    warehouse: Warehouse, folder: str, files_per_batch: int = 1000
) -> DataStreamWriter:
    """Append incoming postings, deduplicating against only the affected day partitions."""

    def append_new_postings(change: Change, extract: ValidatedExtract) -> None:
        batch_df = deduplicate_rows(extract.good_rows(), POSTINGS)
        existing_df = warehouse.read(POSTINGS, extract.days)
        change.append(
            POSTINGS, filter_new_keys(existing_df, batch_df, POSTINGS.columns)
        )

    return _extract_sink(
        warehouse, folder, files_per_batch, POSTINGS, append_new_postings
    )


def merge_snapshots(
    warehouse: Warehouse, folder: str, files_per_batch: int = 1000
) -> DataStreamWriter:
    """Upsert incoming snapshots, whose `line_no` column is a sequence number across all files.

    For each key, the row with the highest line number is kept, regardless of arrival order.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        return latest_per_key(df, SNAPSHOTS.key, ["source_line_no"])

    def upsert_snapshots(change: Change, extract: ValidatedExtract) -> None:
        batch_df = extract.good_rows().selectExpr(
            *SNAPSHOTS.columns, "line_no AS source_line_no"
        )
        upsert = UpsertBatch(warehouse, TRACKED_SNAPSHOTS, get_latest_records(batch_df))
        change.revise(
            TRACKED_SNAPSHOTS,
            get_latest_records(union_all([upsert.stored, upsert.rows])),
        )

    return _extract_sink(
        warehouse, folder, files_per_batch, SNAPSHOTS, upsert_snapshots
    )


def _extract_sink(
    warehouse: Warehouse,
    folder: str,
    files_per_batch: int,
    table: Table,
    write_extract: Callable[[Change, ValidatedExtract], None],
) -> DataStreamWriter:
    source = Location(warehouse.spark, folder)

    def process_batch(change: Change, raw_lines: DataFrame) -> None:
        files = FolderText(raw_lines, source.parent, file_count=files_per_batch)
        with ValidatedExtract.of_files(
            files, table, source, numbered_parts=True
        ) as extract:
            quarantine_bad_rows(change, extract)
            write_extract(change, extract)

    lines = stream_lines(source, files_per_batch)
    return warehouse_sink(lines, warehouse, f"stream {table.name}", process_batch)
