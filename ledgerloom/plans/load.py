"""Load a delivery of extracts into the detail layer.

Keyed tables are upserted with the last row per key; postings have no key and are overwritten.
`load_detail_layer` quarantines invalid rows and is resumable; `load_all_or_nothing` rejects any
delivery that contains them.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.controls.deliveries import find_key_conflicts
from ledgerloom.errors import DeliveryRejectedError, IncompleteDeliveryError
from ledgerloom.functions.literals import string_literal
from ledgerloom.functions.text import LEGACY_ENCODING
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.merge import upsert
from ledgerloom.operators.validation import deduplicate_rows
from ledgerloom.plans.audit import audit_step, audit_on_failure
from ledgerloom.plans.parallel import parallel_map, run_in_parallel
from ledgerloom.sources.extracts import (
    ValidatedExtract,
    Completeness,
    check_completeness,
    get_extract_filename,
    write_extract,
)
from ledgerloom.sources.filesystem import Location
from ledgerloom.sources.warehouse import Change, Warehouse, is_bulk
from ledgerloom.tables import DETAIL_TABLES, POSTINGS, QUARANTINE, VIOLATIONS, Table

_PROGRESS_KEY = "detail load"


@dataclass(frozen=True)
class LoadOptions:
    """Options for reading and loading extracts.

    `keep_repeats` skips deduplication of keyless tables, for sources with legitimate duplicates.

    Files that aren't valid UTF-8 are decoded with the single-byte `legacy_encoding`.

    A missing or headerless extract is treated as empty, which is a no-op for an upsert. It would
    truncate the postings table, so it is rejected there unless `absent_postings_are_empty` is set.
    With `require_complete`, every extract must exist and list all of its table's loaded columns.
    """

    keep_repeats: bool = False
    legacy_encoding: str = LEGACY_ENCODING
    absent_postings_are_empty: bool = False
    require_complete: bool = False


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for one loaded extract: read = bad + repeated + inserted + updated."""

    table_name: str
    rows_read: int
    rows_bad: int
    rows_repeated: int
    rows_inserted: int
    rows_updated: int
    rows_deleted: int


@dataclass(frozen=True)
class ValidationSummary:
    """Counts of invalid rows and conflicting keys found in one extract during a strict load."""

    table_name: str
    rows_bad: int
    conflicting_keys: int


def load_detail_layer(
    warehouse: Warehouse,
    extract_folder: str,
    tables: Sequence[Table] = DETAIL_TABLES,
    options: LoadOptions = LoadOptions(),
) -> list[LoadCounts]:
    """Validate all extracts, then load the valid rows and quarantine the invalid ones.

    Tables are written in parallel but published in order, each with its quarantine rows and audit
    row. After a failure, the next run skips completed tables whose extracts are unchanged. A
    successful run clears the saved progress.
    """
    started_at = datetime.now(UTC)
    warehouse.create_tables()
    folder = Location(warehouse.spark, extract_folder)
    fingerprints = {
        table.name: (folder / get_extract_filename(table)).fingerprint()
        for table in tables
    }
    saved_progress = warehouse.progress(_PROGRESS_KEY) or {}
    completed = {
        name: entry
        for name, entry in saved_progress.items()
        if entry["extract"] == fingerprints.get(name)
    }
    pending = [table for table in tables if table.name not in completed]

    with audit_on_failure(warehouse, "check delivery", started_at):
        _require_complete(folder, options, tables)

    def validate_with_audit(table: Table) -> ValidatedExtract:
        with audit_on_failure(warehouse, get_load_step_name(table), started_at):
            return _validate_extract(folder, options, table)

    with (
        _validate_extracts(warehouse.spark, validate_with_audit, pending) as extracts,
        run_in_parallel(
            warehouse.spark, partial(_write, warehouse, options), extracts
        ) as futures,
    ):
        for table, future in zip(pending, futures, strict=True):
            with audit_step(warehouse, get_load_step_name(table), started_at) as change:
                table_change, counts = future.result()
                change.include(table_change)
                completed[table.name] = {
                    "extract": fingerprints[table.name],
                    "counts": asdict(counts),
                }
                change.record_progress(
                    _PROGRESS_KEY, None if table == pending[-1] else completed
                )
    return [LoadCounts(**completed[table.name]["counts"]) for table in tables]


def load_all_or_nothing(
    warehouse: Warehouse, extract_folder: str, options: LoadOptions = LoadOptions()
) -> list[ValidationSummary]:
    """Load all six detail tables atomically.

    Raises `DeliveryRejectedError` if any row is invalid or any key has conflicting values.
    """
    spark = warehouse.spark
    warehouse.create_tables()
    folder = Location(spark, extract_folder)
    started_at = datetime.now(UTC)
    with audit_on_failure(warehouse, "strict load", started_at):
        _require_complete(folder, options, DETAIL_TABLES)
    with (
        audit_step(warehouse, "strict load", started_at) as change,
        _validate_extracts(
            spark, partial(_validate_extract, folder, options), DETAIL_TABLES
        ) as extracts,
    ):
        summaries = parallel_map(spark, _summarise_validation, extracts)
        errors = [
            f"{summary.table_name}: {summary.rows_bad} bad rows, {summary.conflicting_keys} conflicts"
            for summary in summaries
            if summary.rows_bad or summary.conflicting_keys
        ]
        if errors:
            raise DeliveryRejectedError(
                f"refused {folder}; {'; '.join(errors)}", summaries
            )
        for table_change, _ in parallel_map(
            spark, partial(_write, warehouse, options), extracts
        ):
            change.include(table_change)
    return summaries


def check_delivery(
    warehouse: Warehouse, extract_folder: str, options: LoadOptions = LoadOptions()
) -> None:
    """Validate a delivery and store its violations without loading any data."""
    folder = Location(warehouse.spark, extract_folder)
    options = replace(options, absent_postings_are_empty=True)
    with _validate_extracts(
        folder.spark, partial(_validate_extract, folder, options), DETAIL_TABLES
    ) as extracts:
        store_violations(warehouse, [extract.violations() for extract in extracts])


def store_violations(warehouse: Warehouse, violation_dfs: Sequence[DataFrame]) -> None:
    """Overwrite the violations table, which the source system uses to correct its data."""
    with audit_step(warehouse, "check") as change:
        change.replace(VIOLATIONS, union_all(violation_dfs))


def write_repaired_delivery(
    spark: SparkSession,
    extract_folder: str,
    repaired_folder: str,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Write a copy of a delivery that passes a strict load: valid rows only, deduplicated by key."""
    source_folder = Location(spark, extract_folder)
    target_folder = Location(spark, repaired_folder)

    def repair_extract(table: Table) -> None:
        with _validate_extract(source_folder, options, table) as extract:
            write_extract(
                _prepare_batch(extract, options),
                target_folder / get_extract_filename(table),
            )

    parallel_map(spark, repair_extract, DETAIL_TABLES)


@contextmanager
def read_posting_corrections(
    warehouse: Warehouse, path: str, options: LoadOptions = LoadOptions()
) -> Iterator[DataFrame]:
    """Yield the valid postings from a restatement extract, quarantining its invalid rows."""
    location = Location(warehouse.spark, path)
    if not location.exists():
        raise FileNotFoundError(f"there is no extract {location}")
    with ValidatedExtract.read(location, POSTINGS, options.legacy_encoding) as extract:
        _guard_against_data_loss(extract, options)
        with warehouse.change() as change:
            quarantine_bad_rows(change, extract)
        yield _prepare_batch(extract, options)


def get_completed_tables(warehouse: Warehouse) -> list[str]:
    """Return the names of the tables completed by an interrupted load."""
    return list(warehouse.progress(_PROGRESS_KEY) or {})


def get_load_step_name(table: Table) -> str:
    """Return the audit log step name for loading a table."""
    return f"load {table.name}"


def quarantine_bad_rows(change: Change, extract: ValidatedExtract) -> None:
    """Append the extract's invalid rows to the quarantine table, with file, line and reason."""
    if extract.rows_bad:
        source_expr = f"{string_literal(str(extract.source))} AS source"
        change.append(
            QUARANTINE,
            extract.violations().selectExpr(source_expr, "*").hint("rebalance"),
        )


def _validate_extract(
    folder: Location, options: LoadOptions, table: Table
) -> ValidatedExtract:
    if not folder.is_folder():
        raise FileNotFoundError(f"there is no delivery folder {folder}")
    extract = ValidatedExtract.read(
        folder / get_extract_filename(table), table, options.legacy_encoding
    )
    _guard_against_data_loss(extract, options)
    return extract


def _guard_against_data_loss(extract: ValidatedExtract, options: LoadOptions) -> None:
    """Reject an empty, incomplete extract that would truncate a keyless table.

    A header-only file is explicitly empty; a missing or headerless file is ambiguous.
    """
    if not (
        extract.table.key or extract.rows_read or options.absent_postings_are_empty
    ):
        _raise_if_incomplete({extract.table: extract.source}, options)


def _require_complete(
    folder: Location, options: LoadOptions, tables: Sequence[Table]
) -> None:
    if options.require_complete and tables:
        _raise_if_incomplete(
            {table: folder / get_extract_filename(table) for table in tables}, options
        )


def _raise_if_incomplete(
    locations: dict[Table, Location], options: LoadOptions
) -> None:
    def check_extract(table: Table) -> Completeness:
        return check_completeness(locations[table], table, options.legacy_encoding)

    spark = next(iter(locations.values())).spark
    results = dict(
        zip(locations, parallel_map(spark, check_extract, locations), strict=True)
    )
    errors = [
        " ".join([f"{locations[table]}:", status, *missing_columns])
        for table, (status, missing_columns) in results.items()
        if status != "complete"
    ]
    if errors:
        statuses = {table.name: result.status for table, result in results.items()}
        raise IncompleteDeliveryError(
            f"the delivery is incomplete; {'; '.join(errors)}", statuses
        )


def _summarise_validation(extract: ValidatedExtract) -> ValidationSummary:
    table = extract.table
    conflict_count = (
        find_key_conflicts(extract.good_rows(), table).count() if table.key else 0
    )
    return ValidationSummary(table.name, extract.rows_bad, conflict_count)


def _prepare_batch(extract: ValidatedExtract, options: LoadOptions) -> DataFrame:
    table = extract.table
    valid_df = extract.good_rows()
    if table.key or not options.keep_repeats:
        valid_df = deduplicate_rows(valid_df, table)
    return valid_df.select(*table.delivered_columns)


def _write(
    warehouse: Warehouse, options: LoadOptions, extract: ValidatedExtract
) -> tuple[Change, LoadCounts]:
    """Write one table's new rows and quarantine rows, without publishing them.

    An upsert into a partitioned table reads and rewrites only the date partitions in the extract.
    Quarantining is idempotent: reloading the same file doesn't append its invalid rows again.
    """
    table = extract.table
    change = warehouse.change()
    batch_df = _prepare_batch(extract, options)
    is_partitioned_upsert = bool(table.key and table.day_column)
    existing_df = warehouse.read(table, extract.days if is_partitioned_upsert else None)
    output_df = (
        upsert(existing_df, batch_df, table.key, mark="is_sent")
        if table.key
        else batch_df
    )
    count_exprs = {
        "after": "count(*)",
        "kept": "count_if(is_sent)" if table.key else "count(*)",
    }
    if is_partitioned_upsert:
        # An attached table also rewrites rows from other dates, whose `is_sent` is null.
        count_exprs["after"] = "count(is_sent)"
        counts = change.replace_days(table, extract.days, output_df, **count_exprs)
    else:
        # Deduplication has already distributed the rows evenly across tasks.
        use_bulk_write = not options.keep_repeats and is_bulk(
            extract.rows_read, len(extract.days)
        )
        counts = change.replace(table, output_df, use_bulk_write, **count_exprs)
    quarantine_key = f"quarantined {table.name}"
    fingerprint = extract.source.fingerprint()
    if warehouse.progress(quarantine_key) != fingerprint:
        quarantine_bad_rows(change, extract)
        change.record_progress(quarantine_key, fingerprint)

    rows_before = existing_df.count()
    rows_after = counts["after"]
    rows_loaded = counts["kept"]
    rows_deleted = 0 if table.key else rows_before
    rows_inserted = rows_after - (rows_before - rows_deleted)
    return change, LoadCounts(
        table.name,
        rows_read=extract.rows_read,
        rows_bad=extract.rows_bad,
        rows_repeated=extract.rows_read - extract.rows_bad - rows_loaded,
        rows_inserted=rows_inserted,
        rows_updated=rows_loaded - rows_inserted,
        rows_deleted=rows_deleted,
    )


@contextmanager
def _validate_extracts(
    spark: SparkSession,
    validate: Callable[[Table], ValidatedExtract],
    tables: Sequence[Table],
) -> Iterator[list[ValidatedExtract]]:
    with ExitStack() as stack, run_in_parallel(spark, validate, tables) as futures:
        for future in futures:
            if future.exception() is None:
                stack.enter_context(future.result())
        yield [future.result() for future in futures]
