"""Audit logging: one row per finished step, with its actual start and end times and any error."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.errors import PySparkException

from ledgerloom.errors import LedgerError
from ledgerloom.operators.frames import from_records
from ledgerloom.sources.warehouse import Change, Warehouse
from ledgerloom.tables import AUDIT_LOG


class AuditedChange(Change):
    """A step's pending writes. Set `complaint` to record a non-fatal error in the audit log."""

    complaint: LedgerError | None = None


@contextmanager
def audit_step(
    warehouse: Warehouse, step_name: str, started_at: datetime | None = None
) -> Iterator[AuditedChange]:
    """Run an audited step, yielding a change that collects its writes.

    On success, publish the writes and then append the audit row. On failure, write only an audit
    row with the error, and re-raise it.
    """
    started_at = started_at or datetime.now(UTC)
    with audit_on_failure(warehouse, step_name, started_at), AuditedChange(
        warehouse
    ) as change:
        yield change
    _append_audit_row(warehouse, step_name, started_at, change.complaint)


@contextmanager
def audit_on_failure(
    warehouse: Warehouse, step_name: str, started_at: datetime
) -> Iterator[None]:
    """Run a preliminary part of a step, writing an audit row only if it fails."""
    try:
        yield
    except BaseException as error:
        try:
            _append_audit_row(warehouse, step_name, started_at, error)
        except Exception as audit_error:
            error.add_note(f"The failure couldn't be audited either: {audit_error}")
        raise


def get_error_code(error: BaseException) -> str:
    """Return the error's SQLSTATE, falling back to its class name."""
    if isinstance(error, LedgerError):
        return error.sql_state
    if isinstance(error, PySparkException) and error.getSqlState():
        return error.getSqlState()
    return type(error).__name__


def _append_audit_row(
    warehouse: Warehouse,
    step_name: str,
    started_at: datetime,
    error: BaseException | None,
) -> None:
    """Append an audit row. Writes are serialised, so a nanosecond timestamp serves as the ID."""
    error_fields = (
        (get_error_code(error), str(error) or repr(error)) if error else (None, None)
    )
    ended_at = datetime.now(UTC)
    with warehouse.lock:
        values = (time.time_ns(), started_at, ended_at, step_name, *error_fields)
        record = dict(zip(AUDIT_LOG.columns, values, strict=True))
        warehouse.log(from_records(warehouse.spark, [record], AUDIT_LOG.ddl))
