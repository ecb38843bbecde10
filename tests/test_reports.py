"""Tests for balance and turnover reports on the small bank dataset, using hand-calculated values.

Account 1 has a balance of 1000, then 1200 from 9 January and 1150 from the 15th. Account 2 has 10
dollars worth 500 roubles, then 15 worth 800 from the 10th. Account 3 has 500, 700 on the 9th, 1000
from the 10th and 950 from the 15th. Account 4 has a zero balance.
"""

from datetime import date
from decimal import Decimal
from ledgerloom.queries import analytics
from ledgerloom.tables import POSTINGS
from tests.small_bank import DOLLAR, JANUARY_REPORT, ROUBLE, TABLES, account
from tests.support import to_multiset, jan


def march(day: int) -> date:
    return date(2018, 3, day)


def test_average_daily_balance(on_small_bank):
    rows = on_small_bank(analytics.average_daily_balance)
    assert rows.total() == 12
    assert rows >= to_multiset(
        [
            (
                jan(1),
                1,
                31,
                Decimal("1120.96774194"),
                Decimal("1120.96774194"),
                1000,
                1200,
            ),
            (jan(1), 2, 31, Decimal("13.54838710"), Decimal("712.90322581"), 10, 15),
            (date(2018, 2, 1), 3, 28, 950, 950, 950, 950),
        ]
    )


def test_daily_trial_balance_reconciles_with_marts(on_small_bank):
    rows = on_small_bank(analytics.daily_trial_balance)
    assert rows.total() == 3 * 90
    assert to_multiset(row[1:] for row in rows if row[0] == jan(10)) == to_multiset(
        [("11111", 2, 300, 0, 2000), ("22222", 1, 0, 300, 1000), ("33333", 1, 0, 0, 0)]
    )


def test_currency_revaluation(on_small_bank):
    missing_rate_values = (2, DOLLAR, 1, True, 15, 800, 15, -785)
    assert on_small_bank(analytics.currency_revaluation) == to_multiset(
        [
            (jan(31), 2, DOLLAR, 60, False, 15, 800, 900, 100),
            (date(2018, 2, 28), *missing_rate_values),
            (march(31), *missing_rate_values),
        ]
    )


def test_currency_position(on_small_bank):
    rows = on_small_bank(analytics.currency_position)
    assert rows.total() == 2 * 90
    assert rows >= to_multiset(
        [
            (jan(10), ROUBLE, 1200, 1000, 0, 200, 200),
            (jan(10), DOLLAR, 15, 0, 0, 15, 900),
        ]
    )


def test_negative_balance_intervals_cover_each_negative_day_once(on_small_bank):
    debits = [
        (day, 99, 4, amount, amount)
        for day, amount in [(jan(5), 10), (jan(7), 5), (march(30), 1)]
    ]
    table_overrides = {POSTINGS: [*debits, (jan(9), 4, 99, 15, 15)]}
    assert on_small_bank(
        analytics.negative_balance_spells, table_overrides
    ) == to_multiset(
        [
            (4, jan(5), jan(8), 4, -15, jan(7), False),
            (4, march(30), march(31), 2, -1, march(30), True),
        ]
    )


def test_account_with_any_posting_in_last_30_days_is_not_dormant(on_small_bank):
    extra_postings = [
        (march(2), 99, 2),
        (march(1), 99, 3, 0, 0),
        (date(2018, 4, 1), 4, 1, 1, 1),
    ]
    assert on_small_bank(
        analytics.dormant_accounts, {POSTINGS: TABLES[POSTINGS] + extra_postings}
    ) == to_multiset(
        [
            (1, jan(15), 75, 1150, 1150),
            (3, march(1), 30, 950, 950),
            (4, None, None, 0, 0),
        ]
    )


def test_ageing_buckets_fill_newest_first_and_sum_to_balance(on_small_bank):
    postings = [
        (march(25), 99, 1, 0, 100),
        (march(24), 99, 1, 0, 200),
        (march(31), 1, 99, 1050, 0),
    ]
    assert on_small_bank(analytics.balance_ageing, {POSTINGS: postings}) == to_multiset(
        [(1, 250, 100, 150, 0, 0), (2, 10, 0, 0, 0, 10), (3, 500, 0, 0, 0, 500)]
    )


def test_statement_running_balance_matches_daily_closing_balance(on_small_bank):
    assert on_small_bank(analytics.account_statement) == to_multiset(
        [
            (1, 1, jan(9), "debet", 3, 200, 1200),
            (1, 2, jan(15), "credit", 3, 50, 1150),
            (2, 1, jan(10), "debet", 3, 5, 15),
            (3, 1, jan(9), "credit", 1, 200, 700),
            (3, 2, jan(10), "credit", 2, 300, 1000),
            (3, 3, jan(15), "debet", 1, 50, 950),
        ]
    )


def test_correspondence_counts_every_posting(on_small_bank):
    table_overrides = {POSTINGS: [*TABLES[POSTINGS], (march(5), 99, 2, 8, 8)]}
    assert on_small_bank(
        analytics.ledger_correspondence, table_overrides
    ) == to_multiset(
        [
            (jan(1), "11111", "22222", 2, 500, 500),
            (jan(1), "22222", "11111", 1, 50, 50),
            (march(1), "11111", None, 1, 8, 0),
        ]
    )


def test_top_accounts(on_small_bank):
    assert on_small_bank(analytics.top_accounts_by_turnover) == to_multiset(
        [
            (jan(1), "11111", 1, 2, 300, 300 / 550),
            (jan(1), "11111", 2, 1, 250, 250 / 550),
            (jan(1), "22222", 1, 3, 550, 1.0),
        ]
    )


def test_audit_sample_includes_all_postings_at_or_above_sampling_interval(
    on_small_bank,
):
    million = 10**6
    debits = [(1, 4 * million), (1, -2 * million), (1, 3 * million), (2, 120_000)]
    postings = [
        (jan(day), 3, key, None, amount) for day, (key, amount) in enumerate(debits, 2)
    ]
    assert on_small_bank(
        analytics.posting_audit_sample, {POSTINGS: postings}
    ) == to_multiset(
        [
            (*postings[1], 2 * million, 6 * million, 1),
            (*postings[3], 6 * million, 15 * million, 2),
        ]
    )
