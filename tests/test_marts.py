"""Test the small bank's turnover, balances and Form 101 against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerloom import Books, Conventions, Period, StoredBooks
from ledgerloom.analytics.balances import compute_average_daily_balances
from ledgerloom.errors import MartsNotBuiltError
from ledgerloom.functions.accounts import ASSET, LIABILITY
from ledgerloom.operators.versions import explode_days
from ledgerloom.plans import marts, upkeep
from ledgerloom.queries.drills import InjectedFailure, FaultInjectingWarehouse
from ledgerloom.tables import (
    ACCOUNTS,
    AUDIT_LOG,
    BALANCES,
    FORM_101,
    POSTINGS,
    RATES,
    TURNOVER,
)
from tests.small_bank import (
    DOLLAR,
    OPENING_DATE,
    JANUARY_REPORT,
    TABLES,
    account,
    store_tables,
)
from tests.support import to_multiset, make_df, jan

JANUARY = Period(jan(1), jan(31))
FEBRUARY_1 = date(2018, 2, 1)
MARCH_1 = date(2018, 3, 1)
TWO_MONTHS = Period(jan(1), date(2018, 2, 28))


def get_daily_balances(books: Books):
    return explode_days(books.balance_spans_from_eve).select(*BALANCES.columns)


def test_marts_match_hand_computed_results(bank):
    marts.fill_all_marts(bank, JANUARY)
    assert bank.read(TURNOVER).count() == 6
    assert bank.read(BALANCES).count() == 3 + 4 * 31
    # Balances are not revalued, so account 2's 15 dollars are carried at 800 roubles, not 900.
    closing_balances = [(1, 1150, 1150), (2, 15, 800), (3, 950, 950), (4, 0, 0)]
    assert to_multiset(bank.read(BALANCES, [jan(31)]).drop("on_date")) == to_multiset(
        closing_balances
    )
    assert to_multiset(bank.read(FORM_101)) == to_multiset(JANUARY_REPORT)

    marts.fill_form_101(bank, FEBRUARY_1, foreign_closing="first_day")
    filed_report = [(*JANUARY_REPORT[0][:-3], 1150, 500, 1650), *JANUARY_REPORT[1:]]
    assert to_multiset(bank.read(FORM_101)) == to_multiset(filed_report)


def test_reports_from_stored_marts_match_reports_from_detail_layer(bank):
    marts.fill_daily_marts(bank, JANUARY)
    stored = StoredBooks(bank, JANUARY)
    computed = Books(bank, JANUARY)
    assert to_multiset(stored.form_101([JANUARY])) == to_multiset(JANUARY_REPORT)
    assert to_multiset(
        stored.turnover.select(*computed.turnover.columns)
    ) == to_multiset(computed.turnover)
    averages = [
        to_multiset(compute_average_daily_balances(books.balance_spans))
        for books in (stored, computed)
    ]
    assert averages[0] == averages[1]


def test_report_overwrites_only_its_period_even_when_empty(bank, tmp_path):
    marts.fill_all_marts(bank, TWO_MONTHS)
    store_tables(bank, tmp_path, {ACCOUNTS: [account(1, 11111, ASSET, first=jan(2))]})
    marts.fill_form_101(bank, FEBRUARY_1)
    assert to_multiset(bank.read(FORM_101).select("from_date")) == to_multiset(
        [(FEBRUARY_1,)] * 3
    )


def test_daily_runs_match_range_computation_and_are_idempotent(bank, tmp_path):
    versions_with_gap = [
        account(1, 11111, ASSET, last=jan(1)),
        account(1, 11111, ASSET, first=jan(3)),
    ]
    postings = [(jan(day), 2, 1, day, day) for day in (1, 2, 3)]
    store_tables(
        bank,
        tmp_path,
        {ACCOUNTS: versions_with_gap + TABLES[ACCOUNTS][1:], POSTINGS: postings},
    )
    marts.seed_balances(bank, OPENING_DATE)
    for day in (1, 2, 3, 3):
        marts.fill_turnover(bank, jan(day))
        marts.fill_balances(bank, jan(day))
    marts.seed_balances(bank, OPENING_DATE)

    range_books = Books(bank, Period(jan(1), jan(3)))
    assert to_multiset(bank.read(TURNOVER)) == to_multiset(
        range_books.turnover.select(*TURNOVER.columns)
    )
    assert to_multiset(bank.read(BALANCES)) == to_multiset(
        get_daily_balances(range_books)
    )
    account_balances_df = (
        bank.read(BALANCES).filter("account_rk = 1").select("on_date", "balance_out")
    )
    assert to_multiset(account_balances_df) == to_multiset(
        [(OPENING_DATE, 1000), (jan(1), 1001), (jan(3), 3)]
    )


def test_balances_carry_across_versions_and_freeze_on_an_unknown_side(bank, tmp_path):
    versions = [
        account(1, 11111, ASSET),
        account(1, 22222, LIABILITY, first=jan(15), last=jan(15)),
        account(3, 22222, "A"),
    ]
    store_tables(bank, tmp_path, {ACCOUNTS: versions})
    books = Books(bank, JANUARY)
    closing_balances_df = get_daily_balances(books).filter("on_date = '2018-01-31'")
    assert to_multiset(
        closing_balances_df.select("account_rk", "balance_out")
    ) == to_multiset([(1, 1250), (3, 500)])
    # Account 1 is counted once, under the ledger account of its latest version.
    report_df = books.form_101([JANUARY]).select("ledger_account", "balance_in_total")
    assert to_multiset(report_df) == to_multiset([("11111", 0), ("22222", 1500)])


def test_turnover_sums_exactly_before_currency_conversion(bank, tmp_path):
    min_amount = Decimal("0.00000001")
    rate_row = (jan(1), jan(31), DOLLAR, "0.5")
    postings = [
        *[(jan(1), 1, 3, 100, 100), (jan(1), 1, 3, -100, -100)],
        *[(jan(2), 1, 1, "0.1", "0.1")] * 10,
        *[(jan(3), 2, 99, min_amount, 5)] * 2,
        (jan(4), 1, 3, None, 7),
    ]
    store_tables(bank, tmp_path, {POSTINGS: postings, RATES: [rate_row]})
    assert to_multiset(Books(bank).turnover.select(*TURNOVER.columns)) == to_multiset(
        [
            (jan(2), 1, 1, 1, 1, 1),
            (jan(3), 2, 2 * min_amount, min_amount, 0, 0),
            (jan(4), 3, 0, 0, 7, 7),
        ]
    )


@pytest.mark.parametrize(
    ("rates", "open_ended", "roubles"),
    [
        ([], False, 5),
        ([(jan(1), jan(31), DOLLAR, 60), (jan(10), jan(10), DOLLAR, None)], False, 5),
        ([(jan(1), jan(31), DOLLAR, 60), (jan(5), None, DOLLAR, 70)], False, 300),
        ([(jan(1), jan(31), DOLLAR, 60), (jan(5), None, DOLLAR, 70)], True, 350),
    ],
    ids=["no rate", "null rate", "null end", "open end"],
)
def test_turnover_uses_effective_exchange_rate(
    bank, tmp_path, rates, open_ended, roubles
):
    store_tables(bank, tmp_path, {RATES: rates})
    turnover_df = Books(bank, JANUARY, Conventions(open_ended=open_ended)).turnover
    assert turnover_df.filter("account_rk = 2").first().debet_amount_rub == roubles


def test_interrupted_backfill_resumes_after_last_completed_batch(bank):
    marts.seed_balances(bank, OPENING_DATE)
    marts.fill_turnover(bank, jan(1), jan(31))
    with pytest.raises(InjectedFailure):
        marts.fill_balances(
            FaultInjectingWarehouse(bank, BALANCES, jan(14)), jan(1), jan(31), 12
        )
    resumed = bank.reopened()
    parts_at_failure = set(resumed.parts(BALANCES))
    assert resumed.days(BALANCES)[-1] == jan(12)

    marts.fill_balances(resumed, jan(1), jan(31), 12)
    assert parts_at_failure < set(resumed.parts(BALANCES))
    assert to_multiset(resumed.read(BALANCES)) == to_multiset(
        get_daily_balances(Books(resumed, JANUARY))
    )


def test_restated_marts_match_full_recomputation(spark, bank):
    period = Period(jan(1), date(2018, 2, 3))
    marts.fill_daily_marts(bank, period)
    unchanged_postings = [
        posting for posting in TABLES[POSTINGS] if posting[0] != jan(10)
    ]
    corrected_df = make_df(
        spark, POSTINGS, [*unchanged_postings, (jan(20), 4, 2, 1, 1)]
    )
    restated_days = marts.restate_postings(bank, corrected_df, JANUARY)

    assert restated_days == Period(jan(10), period.last).days()
    recomputed = Books(bank, period)
    assert to_multiset(bank.read(POSTINGS)) == to_multiset(corrected_df)
    assert to_multiset(bank.read(TURNOVER)) == to_multiset(
        recomputed.turnover.select(*TURNOVER.columns)
    )
    assert to_multiset(bank.read(BALANCES)) == to_multiset(
        get_daily_balances(recomputed)
    )
    assert marts.restate_postings(bank, corrected_df, JANUARY) == []


def test_restatement_stops_before_next_seeded_day_and_rebuilds_report(spark, bank):
    marts.fill_daily_marts(bank, JANUARY)
    marts.seed_balances(bank, jan(31))
    marts.fill_form_101(bank, FEBRUARY_1, foreign_closing="first_day")
    corrected_df = make_df(spark, POSTINGS, [*TABLES[POSTINGS], (jan(20), 3, 1, 7, 7)])
    assert (
        marts.restate_postings(bank, corrected_df, JANUARY)
        == Period(jan(20), jan(30)).days()
    )
    assert (
        bank.read(BALANCES, [jan(25)]).filter("account_rk = 1").first().balance_out
        == 1157
    )
    assert bank.read(BALANCES, [jan(31)]).count() == 0
    report_row = bank.read(FORM_101).filter("ledger_account = '11111'").first()
    assert (report_row.turn_deb_rub, report_row.balance_out_val) == (207, 500)


def test_interrupted_backfill_restarts_when_accounts_change(bank, tmp_path):
    marts.seed_balances(bank, OPENING_DATE)
    marts.fill_turnover(bank, jan(1), jan(31))
    with pytest.raises(InjectedFailure):
        marts.fill_balances(
            FaultInjectingWarehouse(bank, BALANCES, jan(20)), jan(1), jan(31), 20
        )
    resumed = bank.reopened()
    store_tables(resumed, tmp_path, {ACCOUNTS: [account(1, 11111, LIABILITY)]})
    marts.fill_balances(resumed, jan(1), jan(31), 20)
    assert resumed.read(BALANCES, [jan(31)]).first().balance_out == 850


def test_if_absent_inserts_each_ledger_account_once_across_run_dates(bank):
    marts.fill_daily_marts(bank, TWO_MONTHS)
    marts.fill_form_101(bank, MARCH_1, FEBRUARY_1, if_absent=["ledger_account"])
    assert to_multiset(bank.read(FORM_101)) == to_multiset(JANUARY_REPORT)


def test_report_requires_built_marts_but_allows_empty_ones(bank, tmp_path):
    store_tables(bank, tmp_path, {POSTINGS: []})
    with pytest.raises(MartsNotBuiltError, match="turnover"):
        marts.fill_form_101(bank, FEBRUARY_1)
    marts.fill_all_marts(bank, JANUARY)
    upkeep.truncate_table(bank, BALANCES.name)
    with pytest.raises(MartsNotBuiltError, match="balances"):
        marts.fill_form_101(bank, FEBRUARY_1)
    assert to_multiset(bank.read(FORM_101).select("balance_out_total")) == to_multiset(
        [(1500,), (500,), (0,)]
    )
    assert bank.read(AUDIT_LOG).filter("log_err_code = '55000'").count() == 2
