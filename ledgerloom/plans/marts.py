"""Jobs that populate the marts. Each overwrites only its own days or period, so reruns are idempotent."""

from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from ledgerloom.controls.deliveries import find_changed_days
from ledgerloom.errors import MartsNotBuiltError
from ledgerloom.functions.accounts import DEFAULT_CONVENTIONS, Conventions
from ledgerloom.functions.literals import group_consecutive_days
from ledgerloom.marts.balances import as_spans, balance_spans
from ledgerloom.marts.books import Books
from ledgerloom.marts.form_101 import (
    ForeignClosing,
    get_required_balance_days,
    form_101,
)
from ledgerloom.marts.turnover import to_leg_amounts
from ledgerloom.operators.frames import tasks_for, union_all
from ledgerloom.operators.merge import filter_new_keys
from ledgerloom.operators.versions import explode_days
from ledgerloom.periods import ONE_DAY, Period
from ledgerloom.plans.audit import audit_step
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.sources.warehouse import Change, Warehouse, is_bulk
from ledgerloom.tables import (
    ACCOUNTS,
    BALANCES,
    FORM_101,
    MARTS,
    POSTINGS,
    TURNOVER,
    Table,
)

_BACKFILL_KEY = "balance backfill"
# Progress keys for each job's processed days. A day may have no rows, so they can't be inferred from the marts.
_SEEDED = "seeded days"
_CARRIED = "carried days"
_SUMMED = "turnover days"
# Progress key for the reports that restatements refresh: maps run date to foreign closing setting.
_REPORTS_KEY = "reports"
_PROGRESS_KEYS_BY_MART = {
    TURNOVER: [_SUMMED],
    BALANCES: [_SEEDED, _CARRIED, _BACKFILL_KEY],
    FORM_101: [_REPORTS_KEY],
}


def seed_balances(
    warehouse: Warehouse, day: date, conventions: Conventions = DEFAULT_CONVENTIONS
) -> None:
    """Seed the balance mart from the snapshot for `day`."""
    with audit_step(warehouse, "seed") as change:
        _write_seed(change, day, conventions)


def get_carried_forward_days(warehouse: Warehouse) -> list[date]:
    """Return the days whose balances were carried forward rather than seeded from a snapshot."""
    processed_days = {
        *warehouse.days(BALANCES),
        *_get_recorded_days(warehouse, _CARRIED),
    }
    return sorted(processed_days - _get_recorded_days(warehouse, _SEEDED))


def fill_turnover(
    warehouse: Warehouse,
    first: date,
    last: date | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> None:
    """Compute the turnover mart for one day, or for `first` to `last` in a single pass."""
    fill_turnover_days(warehouse, Period(first, last or first).days(), conventions)


def fill_turnover_days(
    warehouse: Warehouse,
    days: Sequence[date],
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> None:
    """Compute the turnover mart for any set of days, such as those with late-arriving postings."""
    with audit_step(warehouse, "turnover") as change:
        _write_turnover(change, days, conventions)


def fill_balances(
    warehouse: Warehouse,
    first: date,
    last: date | None = None,
    days_per_step: int | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> None:
    """Carry forward the stored balances from the day before `first`, applying the stored turnover.

    With `days_per_step`, a long range is committed in batches. After an interruption, a call with
    the same range resumes after the last committed day, unless any of its inputs have changed.
    """
    period = Period(first, last or first)

    def fingerprint_inputs(source: Warehouse) -> str:
        return f"{period} {conventions} {source.version(ACCOUNTS, TURNOVER, BALANCES)}"

    with audit_step(warehouse, "balance") as final_change:
        resume_at = (warehouse.progress(_BACKFILL_KEY) or {}).get(
            fingerprint_inputs(warehouse)
        )
        remaining = (
            Period(date.fromisoformat(resume_at), period.last) if resume_at else period
        )
        *earlier_batches, final_batch = (
            remaining.split(days_per_step) if days_per_step else [remaining]
        )
        for batch in earlier_batches:
            with warehouse.change() as change:
                _write_balances(change, batch, conventions)
                next_day = str(batch.last + ONE_DAY)
                change.record_progress(
                    _BACKFILL_KEY,
                    {fingerprint_inputs(warehouse.after(change)): next_day},
                )
        _write_balances(final_change, final_batch, conventions)
        final_change.record_progress(_BACKFILL_KEY, None)


def fill_form_101(
    warehouse: Warehouse,
    *run_dates: date,
    foreign_closing: ForeignClosing = "last_day",
    if_absent: Sequence[str] | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> None:
    """Overwrite the trial balance for the month before each run date, using the stored marts.

    With `if_absent`, the write is insert-only: a row is appended only if no stored row and no row
    from an earlier run date matches it on those key columns.

    Raises `MartsNotBuiltError` if the marts have not been populated for a period.
    """
    with audit_step(warehouse, "report") as change:
        _require_marts(warehouse, run_dates)
        if if_absent:
            report = _build_report(warehouse, run_dates, foreign_closing, conventions)
            first_run_expr = (
                f"min(to_date) OVER (PARTITION BY {', '.join(if_absent)}) AS first_run"
            )
            earliest_rows = report.selectExpr("*", first_run_expr).filter(
                "to_date = first_run"
            )
            change.append(
                FORM_101,
                filter_new_keys(warehouse.read(FORM_101), earliest_rows, if_absent),
            )
        else:
            _write_reports(
                change, dict.fromkeys(run_dates, foreign_closing), conventions
            )


def truncate_marts(warehouse: Warehouse) -> None:
    """Truncate the turnover, balance and report marts in one commit, preserving their schemas."""
    with audit_step(warehouse, "empty marts") as change:
        for mart in MARTS:
            stage_truncate(change, mart)


def stage_truncate(change: Change, table: Table) -> None:
    """Stage a table truncation. For a mart, also clear its progress records."""
    change.truncate(table)
    for progress_key in _PROGRESS_KEYS_BY_MART.get(table, ()):
        change.record_progress(progress_key, None)


def fill_daily_marts(
    warehouse: Warehouse, period: Period, conventions: Conventions = DEFAULT_CONVENTIONS
) -> None:
    """Populate the opening balances, turnover and daily balances for a period.

    The first two are independent, so they are written in parallel but committed in order.
    """
    started_at = datetime.now(UTC)
    steps = {
        "seed": lambda change: _write_seed(change, period.eve, conventions),
        "turnover": lambda change: _write_turnover(change, period.days(), conventions),
    }

    def stage_step(step: str) -> Change:
        steps[step](change := warehouse.change())
        return change

    with run_in_parallel(warehouse.spark, stage_step, steps) as futures:
        for step, future in zip(steps, futures, strict=True):
            with audit_step(warehouse, step, started_at) as change:
                change.include(future.result())
    fill_balances(warehouse, period.first, period.last, conventions=conventions)


def fill_all_marts(
    warehouse: Warehouse, period: Period, conventions: Conventions = DEFAULT_CONVENTIONS
) -> None:
    """Populate the daily marts, then the trial balance for each full month in the period."""
    fill_daily_marts(warehouse, period, conventions)
    if run_dates := [month.last + ONE_DAY for month in period.whole_months()]:
        fill_form_101(warehouse, *run_dates, conventions=conventions)


def rebuild_marts(
    warehouse: Warehouse, period: Period, conventions: Conventions = DEFAULT_CONVENTIONS
) -> None:
    """Truncate the marts and repopulate them for `period` only. The detail layer is unchanged."""
    truncate_marts(warehouse)
    fill_all_marts(warehouse, period, conventions)


def restate_postings(
    warehouse: Warehouse,
    corrected_postings: DataFrame,
    period: Period,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> list[date]:
    """Replace a period's postings and restate all three marts in a single commit.

    Turnover is recomputed for the days whose postings changed. Carried-forward balances are
    recomputed from each of those days up to the end of the mart or the next day seeded from a
    snapshot. Reports that depend on any of these days are rebuilt, except those inserted with
    `if_absent`. Returns the days whose balances were restated.
    """
    with audit_step(warehouse, "restatement") as change:
        change.replace_days(
            POSTINGS,
            period.days(),
            corrected_postings.filter(period.holds("oper_date")),
        )
        old_postings, new_postings = (
            w.read(POSTINGS, period.days())
            for w in (warehouse, warehouse.after(change))
        )
        changed_days = find_changed_days(old_postings, new_postings)
        if not changed_days:
            return []
        _write_turnover(change, changed_days, conventions)

        restated_days = []
        for day_range in group_consecutive_days(get_carried_forward_days(warehouse)):
            if changed_in_range := changed_days.intersection(day_range):
                stale_period = Period(min(changed_in_range), day_range[-1])
                _write_balances(change, stale_period, conventions)
                restated_days += stale_period.days()

        stale_reports = {
            run_date: foreign_closing
            for run_date, foreign_closing in _get_stored_reports(warehouse).items()
            if any(
                Period.month_before(run_date).eve <= d < run_date
                for d in (*changed_days, *restated_days)
            )
        }
        if stale_reports:
            _write_reports(change, stale_reports, conventions)
        return restated_days


def _write_seed(change: Change, day: date, conventions: Conventions) -> None:
    books = Books(change.warehouse, Period.of_day(day + ONE_DAY), conventions)
    change.replace_days(BALANCES, [day], books.opening_balances)
    _record_days(change, _SEEDED, _get_recorded_days(change.warehouse, _SEEDED) | {day})


def _write_turnover(
    change: Change, days: Collection[date], conventions: Conventions
) -> None:
    source = change.warehouse.after(change)
    postings = source.read(POSTINGS, days)
    num_tasks = None
    if bulk := is_bulk(_estimate_account_days(source, days), len(days)):
        num_tasks = tasks_for(source.spark, postings.count())
    books = Books(source, conventions=conventions)
    change.replace_days(
        TURNOVER,
        days,
        books.turnover_of(to_leg_amounts(postings), days, num_tasks),
        bulk,
    )
    _record_days(change, _SUMMED, _get_recorded_days(source, _SUMMED) | set(days))


def _write_balances(change: Change, period: Period, conventions: Conventions) -> None:
    source = change.warehouse.after(change)
    days = set(period.days())
    opening_balances = source.read(BALANCES, [period.eve])
    turnover = source.read(TURNOVER, days)
    account_spans = Books(source, period, conventions).account_spans
    estimated_rows = _estimate_account_days(source, days)
    num_tasks = None
    if bulk := is_bulk(estimated_rows, len(days)):
        # Size for both: a task still holds its sorted turnover while sorting balances by day for the write.
        num_tasks = tasks_for(source.spark, estimated_rows + turnover.count())
    balances = explode_days(
        balance_spans(opening_balances, turnover, account_spans, period, num_tasks)
    )
    change.replace_days(BALANCES, days, balances, bulk)
    _record_days(change, _CARRIED, _get_recorded_days(source, _CARRIED) | days)
    _record_days(change, _SEEDED, _get_recorded_days(source, _SEEDED) - days)


def _estimate_account_days(source: Warehouse, days: Collection[date]) -> int:
    """Estimate an upper bound on a daily mart's row count for the given days."""
    account_count = (
        source.read(ACCOUNTS).selectExpr("approx_count_distinct(account_rk)").first()[0]
    )
    return account_count * len(days)


def _write_reports(
    change: Change, reports: dict[date, ForeignClosing], conventions: Conventions
) -> None:
    source = change.warehouse.after(change)
    report_rows = union_all(
        _build_report(
            source,
            [day for day in reports if reports[day] == closing],
            closing,
            conventions,
        )
        for closing in set(reports.values())
    )
    change.replace_days(
        FORM_101, [run_date - ONE_DAY for run_date in reports], report_rows
    )
    all_reports = _get_stored_reports(source) | reports
    change.record_progress(
        _REPORTS_KEY, {str(day): closing for day, closing in all_reports.items()}
    )


def _build_report(
    source: Warehouse,
    run_dates: Sequence[date],
    foreign_closing: ForeignClosing,
    conventions: Conventions,
) -> DataFrame:
    periods = [Period.month_before(run_date) for run_date in run_dates]
    books = Books(source, conventions=conventions)
    turnover = source.read(
        TURNOVER, {day for period in periods for day in period.days()}
    )
    balances = as_spans(
        source.read(BALANCES, get_required_balance_days(periods, foreign_closing))
    )
    return form_101(
        turnover, balances, books.accounts, books.chart, periods, foreign_closing
    )


def _require_marts(warehouse: Warehouse, run_dates: Sequence[date]) -> None:
    turnover_days = {*warehouse.days(TURNOVER), *_get_recorded_days(warehouse, _SUMMED)}
    balance_days = {
        *get_carried_forward_days(warehouse),
        *_get_recorded_days(warehouse, _SEEDED),
    }
    for period in map(Period.month_before, run_dates):
        if turnover_days.isdisjoint(period.days()):
            raise MartsNotBuiltError(
                f"no turnover was filled for {period.first} to {period.last}"
            )
        if period.last not in balance_days:
            raise MartsNotBuiltError(f"the balances weren't carried to {period.last}")


def _get_stored_reports(warehouse: Warehouse) -> dict[date, ForeignClosing]:
    recorded_reports = warehouse.progress(_REPORTS_KEY) or {}
    return {
        date.fromisoformat(run_date): closing
        for run_date, closing in recorded_reports.items()
    }


def _get_recorded_days(warehouse: Warehouse, progress_key: str) -> set[date]:
    periods = (
        Period(*map(date.fromisoformat, bounds))
        for bounds in warehouse.progress(progress_key) or []
    )
    return {day for period in periods for day in period.days()}


def _record_days(change: Change, progress_key: str, days: set[date]) -> None:
    change.record_progress(
        progress_key,
        [[str(group[0]), str(group[-1])] for group in group_consecutive_days(days)],
    )
