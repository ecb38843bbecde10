"""Tests that bulk writes of daily tables skip the shuffle by day and produce the same rows."""

import pytest

from ledgerloom import Books, Period, Warehouse
from ledgerloom.operators.versions import explode_days
from ledgerloom.plans import marts
from ledgerloom.plans.month_end import close_month
from ledgerloom.queries.drills import InjectedFailure, FaultInjectingWarehouse
from ledgerloom.tables import ACCOUNTS, BALANCES, POSTINGS, TURNOVER
from tests import small_bank
from tests.support import to_multiset, make_df, jan

JANUARY = Period(jan(1), jan(31))


@pytest.fixture
def shuffled_by_day(monkeypatch) -> set[str]:
    """Lower the bulk-write threshold to one row and record which tables are still shuffled."""
    table_names = set()
    original_write_parts = Warehouse.write_parts

    def spy_write_parts(self, table, df, *args):
        if "REBALANCE_PARTITIONS_BY_COL" in df._jdf.queryExecution().simpleString():
            table_names.add(table.name)
        return original_write_parts(self, table, df, *args)

    monkeypatch.setattr("ledgerloom.sources.warehouse.BULK_ROWS", 1)
    monkeypatch.setattr(Warehouse, "write_parts", spy_write_parts)
    return table_names


def recompute_balances(warehouse):
    return explode_days(Books(warehouse, JANUARY).balance_spans_from_eve).select(
        *BALANCES.columns
    )


def test_bulk_restatement_skips_shuffle_by_day(spark, bank, shuffled_by_day):
    marts.fill_daily_marts(bank, JANUARY)
    late_posting = (jan(20), 4, 2, 10**12, 10**11)
    marts.restate_postings(
        bank, make_df(spark, POSTINGS, [late_posting]), Period(jan(16), jan(31))
    )
    assert not shuffled_by_day
    assert to_multiset(bank.read(POSTINGS)) == to_multiset(
        [*small_bank.TABLES[POSTINGS], late_posting]
    )
    assert to_multiset(bank.read(BALANCES)) == to_multiset(recompute_balances(bank))


def test_bulk_rebuild_skips_shuffle_by_day(bank, shuffled_by_day):
    marts.rebuild_marts(bank, JANUARY)
    assert not shuffled_by_day
    assert to_multiset(bank.read("dm_f101_round_f")) == to_multiset(
        small_bank.JANUARY_REPORT
    )


def test_bulk_month_end_close_shuffles_only_imported_report(
    warehouse, tmp_path, shuffled_by_day
):
    close_month(
        warehouse,
        small_bank.write_delivery(tmp_path / "delivery"),
        jan(1).replace(month=2),
    )
    assert shuffled_by_day == {"dm_f101_round_f_v2"}
    assert to_multiset(warehouse.read(POSTINGS)) == to_multiset(
        small_bank.TABLES[POSTINGS]
    )
    assert to_multiset(warehouse.read("dm_f101_round_f")) == to_multiset(
        small_bank.JANUARY_REPORT
    )


def test_bulk_backfill_resumes_without_shuffling_or_rewriting_partitions(
    bank, shuffled_by_day
):
    marts.seed_balances(bank, JANUARY.eve)
    marts.fill_turnover(bank, jan(1), jan(31))
    with pytest.raises(InjectedFailure):
        marts.fill_balances(
            FaultInjectingWarehouse(bank, BALANCES, jan(16)), jan(1), jan(31), 16
        )
    reopened = bank.reopened()
    committed_parts = reopened.parts(BALANCES)
    marts.fill_balances(reopened, jan(1), jan(31), 16)
    assert not shuffled_by_day
    assert reopened.parts(BALANCES)[:17] == committed_parts
    assert to_multiset(reopened.read(BALANCES)) == to_multiset(
        recompute_balances(reopened)
    )


def test_backfill_task_sizing_counts_turnover_and_balance_rows(
    bank, shuffled_by_day, monkeypatch
):
    marts.fill_turnover(bank, jan(1), jan(31))
    row_estimates = []
    monkeypatch.setattr(
        marts, "tasks_for", lambda spark, num_rows: row_estimates.append(num_rows) or 1
    )
    marts.fill_balances(bank, jan(1), jan(31))
    num_accounts = bank.read(ACCOUNTS).select("account_rk").distinct().count()
    assert row_estimates == [31 * num_accounts + bank.read(TURNOVER).count()]
    assert len(bank.read(BALANCES).inputFiles()) == 31


def test_failed_backfill_writes_no_partitions_past_failure_date(bank, tmp_path):
    with pytest.raises(InjectedFailure):
        marts.fill_balances(
            FaultInjectingWarehouse(bank, BALANCES, jan(16)), jan(1), jan(31), 16
        )
    assert (
        max(folder.name for folder in tmp_path.rglob("on_date=*"))
        == "on_date=2018-01-17"
    )
    assert bank.reopened().days(BALANCES) == Period(jan(1), jan(16)).days()
