"""Test each control against hand-computed results, using the small bank with injected faults."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from ledgerloom import Books, Period
from ledgerloom.controls.reconciliation import build_movement_bridge
from ledgerloom.functions.accounts import ASSET, LIABILITY
from ledgerloom.queries import controls, loads
from ledgerloom.sources.packed_files import RAW_TABLES, REPORT_FILES
from ledgerloom.tables import ACCOUNTS, AUDIT_LOG, POSTINGS, SNAPSHOTS
from tests.small_bank import DOLLAR, OPENING_DATE, TABLES, account
from tests.support import to_multiset, jan

FEBRUARY_1 = date(2018, 2, 1)
# Account 1 expires mid-month, account 2 has an invalid side (Latin "A") that freezes its
# balance, and account 3 is on the wrong side.
ACCOUNTS_WITH_VIOLATIONS = [
    account(1, 11111, ASSET, last=jan(20)),
    account(2, 11111, "A", "840"),
    account(3, 22222, ASSET),
]


def timestamp_at(offset_seconds: int) -> datetime:
    return datetime(2018, 1, 1, tzinfo=UTC) + timedelta(seconds=offset_seconds)


AUDIT_LOG_ROWS = [
    (5, timestamp_at(0), timestamp_at(4), "load", None, None),
    (4, timestamp_at(10), timestamp_at(11), "load", None, ""),
    (6, timestamp_at(10), timestamp_at(11), "load", "22001", None),
    (2, timestamp_at(20), timestamp_at(22), "load", None, None),
    (3, timestamp_at(30), timestamp_at(29), "load", None, None),
    (1, timestamp_at(40), timestamp_at(41), "Load", "23000", None),
]


def test_three_overlapping_versions_give_three_pairs(on_small_bank):
    spans = [(1, 10), (5, 20), (10, 12), (21, 22), (6, 2)]
    versions = [
        account(1, 11111, ASSET, first=jan(start), last=jan(end))
        for start, end in spans
    ]
    assert on_small_bank(
        controls.version_overlaps, {ACCOUNTS: versions}
    ) == to_multiset(
        ("md_account_d", 1, jan(earlier), jan(later), jan(end), days)
        for earlier, later, end, days in [(1, 5, 10, 6), (1, 10, 10, 1), (5, 10, 12, 3)]
    )


def test_validity_gap_reports_previous_day_balance_as_lost(on_small_bank):
    versions = [
        account(1, 11111, ASSET, last=jan(9)),
        account(1, 11111, ASSET, first=jan(12)),
    ]
    actual = on_small_bank(controls.account_validity_gaps, {ACCOUNTS: versions})
    assert actual == to_multiset([(1, jan(10), jan(11), 2, 1200)])


def test_finds_orphaned_opening_balances(on_small_bank):
    versions = [account(1, 11111, ASSET), account(2, 11111, ASSET, first=jan(2))]
    assert on_small_bank(
        controls.lost_opening_balances, {ACCOUNTS: versions}
    ) == to_multiset(
        [
            (OPENING_DATE, 2, DOLLAR, 10, "not_valid"),
            (OPENING_DATE, 3, 1, 500, "unknown_account"),
        ]
    )


def test_master_data_check_returns_one_row_per_violation(on_small_bank):
    invalid_rows = [
        (jan(1), OPENING_DATE, 5, "11111", "A", 9, "1"),
        account(6, 22222, ASSET),
    ]
    account_5_violations = [
        "number_format",
        "unknown_side",
        "inverted_dates",
        "unknown_currency",
    ]
    expected = [(3, "code_mismatch"), (4, "unknown_ledger"), (6, "side_mismatch")]
    overrides = {ACCOUNTS: TABLES[ACCOUNTS] + invalid_rows}
    assert on_small_bank(controls.account_master_check, overrides) == to_multiset(
        (key, jan(1), rule)
        for key, rule in [*expected, *((5, rule) for rule in account_5_violations)]
    )


def test_dropped_legs_cover_all_legs_excluded_from_turnover(on_small_bank):
    overrides = {POSTINGS: [*TABLES[POSTINGS], *[(OPENING_DATE, 99, 1, 5, None)] * 2]}
    assert on_small_bank(controls.dropped_posting_legs, overrides) == to_multiset(
        [
            (OPENING_DATE, 99, "credit", "unknown_account", 2, 10),
            (OPENING_DATE, 1, "debet", "not_valid", 2, 0),
        ]
    )


def test_default_rate_exposure_includes_only_foreign_turnover_without_rate(
    on_small_bank,
):
    overrides = {POSTINGS: [*TABLES[POSTINGS], (FEBRUARY_1, 3, 2, 420, 7)]}
    actual = on_small_bank(controls.default_rate_exposure, overrides)
    assert actual == to_multiset([(FEBRUARY_1, DOLLAR, "no_rate", 1, 7, 0, 60)])


def test_duplicate_detection_uses_null_safe_equality(on_small_bank):
    overrides = {POSTINGS: [*[(jan(2), 1, 2, 5, None)] * 3, (jan(2), 1, 2, 5, 0)]}
    actual = on_small_bank(controls.duplicate_postings, overrides)
    assert actual == to_multiset([(jan(2), 1, 2, 5, None, 3, 10, None)])


def test_double_entry_check_tolerates_one_rouble_difference(on_small_bank):
    postings = [
        (jan(10), 3, 2, 301, 5),
        (jan(10), 3, 2, 302, 5),
        (jan(10), 99, 2, 1, 1),
    ]
    actual = on_small_bank(controls.double_entry_check, {POSTINGS: postings})
    assert actual == to_multiset([(jan(10), 3, 1, 1, 600, 603, 2)])


def test_reversal_matching_skips_already_matched_and_later_originals(on_small_bank):
    postings = [
        (jan(day), 3, 1, amount, amount)
        for day, amount in [(2, 4), (5, -4), (5, -4), (9, 4), (9, -4)]
    ]
    assert on_small_bank(
        controls.reversal_matching, {POSTINGS: postings}
    ) == to_multiset(
        [
            (*postings[1], 1, jan(2), 3),
            (*postings[2], 2, None, None),
            (*postings[4], 1, jan(9), 0),
        ]
    )


def test_reconciles_snapshots_with_computed_balances(on_small_bank):
    snapshots = [
        (jan(31), key, 1, balance)
        for key, balance in [(1, 1150), (2, 14), (3, None), (99, 1)]
    ]
    snapshots += TABLES[SNAPSHOTS]
    actual = on_small_bank(controls.snapshot_reconciliation, {SNAPSHOTS: snapshots})
    assert to_multiset(row[1:] for row in actual.elements()) == to_multiset(
        [
            (1, 1150, 1150, 0, "match"),
            (2, 14, 15, -1, "mismatch"),
            (3, None, 950, None, "null_snapshot"),
            (99, 1, None, None, "no_balance"),
        ]
    )


def test_form_101_control_finds_differences_and_bridge_explains_them(on_small_bank):
    assert on_small_bank(
        controls.form_101_control, {ACCOUNTS: ACCOUNTS_WITH_VIOLATIONS}
    ) >= to_multiset(
        [
            (jan(1), "11111", ASSET, 1950, -1450, None, "failed"),
            (jan(1), "22222", LIABILITY, 950, -900, None, "failed"),
            (FEBRUARY_1, "11111", ASSET, 500, 0, 0, "ok"),
        ]
    )
    assert on_small_bank(
        controls.form_101_movement_bridge, {ACCOUNTS: ACCOUNTS_WITH_VIOLATIONS}
    ) >= to_multiset(
        [
            (jan(1), "11111", -1450, -1150, -300, 0, 0),
            (jan(1), "22222", -900, 0, 0, -900, 0),
        ]
    )


def test_movement_bridge_reports_unexplained_difference(bank):
    months = [Period(jan(1), jan(31))]
    books = Books(bank, *months)
    report_df = books.form_101(months)
    tampered_df = report_df.withColumn(
        "balance_out_total", report_df.balance_out_total + 3
    )
    spans_df = books.balance_spans_from_eve
    bridge_df = build_movement_bridge(
        tampered_df, books.turnover, spans_df, books.accounts, months
    )
    assert to_multiset(bridge_df.select("from_lapsed_accounts", "unexplained")) == {
        (0, 3): 2
    }


def test_report_file_control_flags_manual_edits_and_ignores_float_error(on_small_bank):
    content = b"ledger_account;turn_deb_rub;turn_deb_val;turn_deb_total"
    content += b"\n1;1;2;3.009\n\n2;1;2;2.99\n3;1;;9"
    actual = on_small_bank(
        controls.report_file_control, {REPORT_FILES: [("a.csv", content)]}
    )
    assert actual == to_multiset([("a.csv", 4, "turn_deb", "2", Decimal("-0.01"))])


def test_audit_history_statistics_and_streaks(on_small_bank):
    overrides = {AUDIT_LOG: AUDIT_LOG_ROWS}
    history = sorted(
        on_small_bank(controls.audit_history, overrides), key=lambda row: row[1]
    )
    assert [(*row[:2], row[-2] // 10**6, row[-1]) for row in history] == [
        *[(5, 1, 4, False), (4, 2, 1, True), (6, 3, 1, True)],
        *[(2, 4, 2, False), (3, 5, -1, False), (1, 6, 1, True)],
    ]
    assert on_small_bank(controls.audit_step_statistics, overrides) == to_multiset(
        [
            (jan(1), "load", 5, 2, 6e6, 2e6, 4e6),
            (jan(1), "Load", 1, 1, None, None, None),
        ]
    )
    assert on_small_bank(controls.audit_failure_streaks, overrides) == to_multiset(
        [
            ("load", 4, timestamp_at(10), None, 2, timestamp_at(22)),
            ("Load", 1, timestamp_at(40), "23000", 1, None),
        ]
    )


def test_delivery_preview_uses_parsed_values(on_small_bank):
    first_row, second_row = (
        [str(value) for value in row] for row in TABLES[ACCOUNTS][:2]
    )
    raw_accounts = [
        ("01.01.2018", *first_row[1:], 1),
        (*second_row, 2),
        (*second_row[:4], LIABILITY, "2", "084", 3),
        (*first_row[:2], "7.0", *first_row[3:], 4),
    ]
    raw_postings = [("09.01.2018", "3", "1", "2e2", "200", n) for n in (1, 2)]
    raw_postings += [
        ("2018-01-10", "3", "2", "301", " NaN", 3),
        ("soon", "3", "2", "1", "1", 4),
    ]
    overrides = {
        POSTINGS: TABLES[POSTINGS][:1] * 2 + TABLES[POSTINGS][:2],
        RAW_TABLES[ACCOUNTS]: raw_accounts,
        RAW_TABLES[POSTINGS]: raw_postings,
        RAW_TABLES[SNAPSHOTS]: [],
    }
    assert on_small_bank(loads.account_change_feed, overrides) == to_multiset(
        [
            (jan(1), 1, 1, "unchanged", None),
            (jan(1), 2, 3, "update", "char_type,currency_code"),
            (jan(1), 7, 4, "insert", None),
        ]
    )
    assert on_small_bank(loads.posting_refresh_diff, overrides) == to_multiset(
        [(jan(9), 1, 2, 0, -400, -400), (jan(10), 0, 1, 1, -5, 1)]
    )
    profile = on_small_bank(loads.extract_column_profile, overrides)
    assert profile.total() == 16
    assert all(
        sum(row[2:5]) == (0 if row[0] == "raw_balance" else 4) for row in profile
    )
    assert profile >= to_multiset(
        ("raw_posting", *column_stats)
        for column_stats in [
            ("oper_date", 0, 1, 3, 2, 10),
            ("debet_amount", 1, 0, 3, 2, 4),
        ]
    )
