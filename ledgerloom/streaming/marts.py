"""Incrementally update turnover, closing balances and month-to-date totals from streamed postings.

Rouble turnover is rounded per day, so a batch can't simply be converted and added. Each affected
account-day is re-aggregated with its existing row. Balances and monthly totals are linear in
turnover, so they can be updated exactly from the delta between the new and old turnover rows.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.accounts import (
    DEFAULT_CONVENTIONS,
    Conventions,
    signed_change,
)
from ledgerloom.functions.literals import date_literal
from ledgerloom.functions.money import MONEY_TYPE, money_sum
from ledgerloom.marts import form_101
from ledgerloom.marts.books import Books
from ledgerloom.marts.turnover import sum_daily_amounts, to_leg_amounts
from ledgerloom.operators.amounts import pack_decimals, unpacked
from ledgerloom.operators.frames import summarise, tasks_for, union_all
from ledgerloom.operators.versions import (
    clip_spans,
    point_in_time_join,
    with_unbroken_since,
)
from ledgerloom.sources.scratch import Staged
from ledgerloom.sources.warehouse import Change, Warehouse
from ledgerloom.streaming.revisions import UpsertBatch
from ledgerloom.streaming.sink import warehouse_sink
from ledgerloom.tables import (
    BALANCE_AMOUNTS,
    CLOSING_BALANCES,
    MONTHLY_TURNOVER,
    TURNOVER,
    TURNOVER_AMOUNTS,
    Table,
)


class DerivedMart(Protocol):
    """A table of keys and amounts maintained incrementally from the turnover mart."""

    table: Table

    def without_turnover(self) -> DataFrame:
        """Return all initial rows, before any postings are applied."""

    def changes(self, turnover: DataFrame) -> DataFrame:
        """Return the amount deltas for the given turnover rows, with one row per key."""


def stream_postings_to_marts(
    postings: DataFrame,
    warehouse: Warehouse,
    derived_marts: Sequence[DerivedMart] = (),
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataStreamWriter:
    """Stream postings into the turnover mart, updating the derived marts in the same commit.

    A new derived mart is first backfilled from existing turnover. After that, it must be passed
    on every restart, and no other job may modify the turnover mart.
    """
    with warehouse.change() as change:
        for mart in derived_marts:
            if not warehouse.has(mart.table.full_name):
                rows = mart.without_turnover()
                if warehouse.parts(TURNOVER):
                    rows = _apply_deltas(
                        mart.table, rows, mart.changes(warehouse.read(TURNOVER))
                    )
                change.replace(mart.table, rows)

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        upsert = UpsertBatch(
            warehouse, TURNOVER, sum_daily_amounts(to_leg_amounts(batch_df))
        )
        # Stage existing rows: the lookup can shuffle whole days, and each derived mart reuses it.
        existing_df = Staged(upsert.stored).rows if derived_marts else upsert.stored
        books = Books(warehouse, conventions=conventions)
        task_count = tasks_for(warehouse.spark, upsert.row_count)
        turnover = books.summed(
            union_all([existing_df, upsert.rows]), upsert.days, task_count
        )
        if derived_marts:
            turnover = Staged(turnover.select(*TURNOVER.columns)).rows
        change.revise(
            TURNOVER, turnover, removed="credit_amount = 0 AND debet_amount = 0"
        )
        for mart in derived_marts:
            negated = (f"-{name} AS {name}" for name in TURNOVER_AMOUNTS)
            deltas_df = union_all(
                [turnover, existing_df.selectExpr(*TURNOVER.key, *negated)]
            )
            mart_upsert = UpsertBatch(warehouse, mart.table, mart.changes(deltas_df))
            change.revise(
                mart.table,
                _apply_deltas(mart.table, mart_upsert.stored, mart_upsert.rows),
            )

    return warehouse_sink(postings, warehouse, "stream turnover", process_batch)


def _apply_deltas(table: Table, base_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    amount_columns = [column for column in table.columns if column not in table.key]
    nested_df = deltas_df.selectExpr(
        *table.key, f"struct({', '.join(amount_columns)}) AS added"
    )
    return base_df.join(nested_df, list(table.key), "left").selectExpr(
        *table.key,
        *(f"{name} + coalesce(added.{name}, 0) AS {name}" for name in amount_columns),
    )


class ClosingBalances:
    """Each account's balance on the last day of the reporting period.

    Only the contiguous validity interval ending on that day contributes. The opening balance is
    included only if that interval covers the whole period.
    """

    def __init__(self, books: Books):
        self._books = books
        self.table = CLOSING_BALANCES.clone(
            f"{CLOSING_BALANCES.name}_{books.period.last:%Y%m%d}"
        )
        spans = with_unbroken_since(
            clip_spans(books.account_spans, books.period), "account_rk"
        )
        interval_end = "max(valid_to) OVER (PARTITION BY account_rk, unbroken_since) AS stretch_end"
        self._final_stretches = Staged(
            spans.selectExpr("*", interval_end)
            .filter(f"stretch_end = {date_literal(books.period.last)}")
            .select(
                "account_rk", "valid_from", "valid_to", "unbroken_since", "debit_sign"
            )
        ).rows

    def without_turnover(self) -> DataFrame:
        opening_balances = self._books.opening_balances.selectExpr(
            "account_rk", "date_add(on_date, 1) AS unbroken_since", *BALANCE_AMOUNTS
        )
        return (
            self._final_stretches.filter("valid_from = unbroken_since")
            .join(opening_balances, ["account_rk", "unbroken_since"], "left")
            .selectExpr(
                "account_rk", *(f"coalesce({n}, 0) AS {n}" for n in BALANCE_AMOUNTS)
            )
        )

    def changes(self, turnover: DataFrame) -> DataFrame:
        net_debits = turnover.selectExpr(
            *TURNOVER.key,
            "debet_amount - credit_amount AS balance_out",
            "debet_amount_rub - credit_amount_rub AS balance_out_rub",
        )
        matched_df = point_in_time_join(
            pack_decimals(net_debits), self._final_stretches, "account_rk"
        )
        deltas_df = unpacked(matched_df).selectExpr(
            "account_rk",
            *(f"{signed_change(name)} AS {name}" for name in BALANCE_AMOUNTS),
        )
        sum_exprs = [f"{money_sum(name)} AS {name}" for name in BALANCE_AMOUNTS]
        return summarise(deltas_df, ["account_rk"], *sum_exprs)


class MonthlyTurnover:
    """The Form 101 turnover columns for each full month of the reporting period."""

    def __init__(self, books: Books):
        self._books = books
        self._months = books.period.whole_months()
        self.table = MONTHLY_TURNOVER.clone(
            f"{MONTHLY_TURNOVER.name}_{books.period.last:%Y%m%d}"
        )

    def without_turnover(self) -> DataFrame:
        zero_exprs = [
            f"CAST(0 AS {MONEY_TYPE}) AS {name}" for name in self.table.columns[2:]
        ]
        codes = form_101.get_reported_codes(self._books.accounts, self._months)
        return codes.selectExpr(*self.table.key, *zero_exprs)

    def changes(self, turnover: DataFrame) -> DataFrame:
        amounts = form_101.union_mart_amounts(turnover)
        totals = form_101.sum_by_ledger_code(
            amounts, self._books.accounts, self._months
        )
        return totals.selectExpr(
            *self.table.key, *form_101.build_measure_columns(["turn_deb", "turn_cre"])
        )
