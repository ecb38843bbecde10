"""Test loading of deliveries. The malformed lines are synthetic."""

from datetime import date

import pytest

from ledgerloom import Warehouse
from ledgerloom.errors import DeliveryRejectedError, IncompleteDeliveryError
from ledgerloom.plans.load import (
    LoadCounts,
    LoadOptions,
    get_completed_tables,
    load_all_or_nothing,
    load_detail_layer,
)
from ledgerloom.queries.drills import InjectedFailure, FaultInjectingWarehouse
from ledgerloom.tables import (
    ACCOUNTS,
    AUDIT_LOG,
    CURRENCIES,
    DETAIL_TABLES,
    POSTINGS,
    QUARANTINE,
    SNAPSHOTS,
)
from tests import small_bank
from tests.small_bank import OPENING_DATE
from tests.support import to_multiset, jan


@pytest.fixture
def delivery(tmp_path):
    return small_bank.write_delivery(tmp_path / "delivery")


def append_lines(delivery, table, *lines: str) -> None:
    with (delivery / f"{table.name}.csv").open("a", encoding="utf-8") as file:
        file.write("".join(f"\n{line}" for line in lines))


def read_tables(warehouse, tables=DETAIL_TABLES) -> dict:
    return {table.name: to_multiset(warehouse.read(table)) for table in tables}


def read_audit_outcomes(warehouse):
    return to_multiset(warehouse.read(AUDIT_LOG).select("log_message", "log_err_code"))


def test_upsert_keeps_last_row_per_key_and_is_idempotent(bank, delivery):
    append_lines(
        delivery,
        SNAPSHOTS,
        "31.12.2017;1.0;;NaN",
        "31.01.2018;1;1;5",
        "31.12.2017;2;2;ten",
    )
    (counts,) = load_detail_layer(bank, delivery, [SNAPSHOTS])
    expected = [
        (OPENING_DATE, 1, None, None),
        (OPENING_DATE, 2, 2, 10),
        (OPENING_DATE, 3, 1, 500),
        (jan(31), 1, 1, 5),
    ]
    assert to_multiset(bank.read(SNAPSHOTS)) == to_multiset(expected)
    assert counts == LoadCounts("ft_balance_f", 6, 1, 1, 1, 3, 0)
    assert to_multiset(bank.read(QUARANTINE).drop("source")) == to_multiset(
        [("ft_balance_f", "ft_balance_f.csv", 7, "balance_out", "unreadable", "ten")]
    )

    (rerun_counts,) = load_detail_layer(bank, delivery, [SNAPSHOTS])
    assert rerun_counts == LoadCounts("ft_balance_f", 6, 1, 1, 0, 4, 0)
    assert bank.read(QUARANTINE).count() == 1
    assert to_multiset(bank.read(SNAPSHOTS)) == to_multiset(expected)


def test_upsert_handles_calendar_boundary_dates(warehouse, tmp_path):
    rows = [(day, 1, 1, 1) for day in (date.min, date(1582, 10, 10), date.max)]
    delivery = small_bank.write_delivery(tmp_path / "delivery", {SNAPSHOTS: rows})
    for _ in range(2):
        load_detail_layer(warehouse, delivery, [SNAPSHOTS])
    assert to_multiset(warehouse.read(SNAPSHOTS)) == to_multiset(rows)


@pytest.mark.parametrize(("keep_repeats", "copies"), [(False, 1), (True, 2)])
def test_load_fully_overwrites_postings(bank, tmp_path, keep_repeats, copies):
    delivery = small_bank.write_delivery(
        tmp_path / "delivery", {POSTINGS: [(jan(2), 1, 2, 5, None)]}
    )
    append_lines(delivery, POSTINGS, "02.01.2018;1;2;5.00;N/A")
    load_detail_layer(
        bank, delivery, [POSTINGS], LoadOptions(keep_repeats=keep_repeats)
    )
    assert to_multiset(bank.read(POSTINGS)) == to_multiset(
        [(jan(2), 1, 2, 5, None)] * copies
    )


def test_load_decodes_windows_1251_and_ignores_subfolders(warehouse, tmp_path):
    small_bank.write_delivery(tmp_path / "archive")
    text = (
        "CURRENCY_RK;DATA_ACTUAL_DATE;CURRENCY_CODE;CODE_ISO_CHAR\n9;2018-01-01;8.0;ЁЖ№"
    )
    (tmp_path / "md_currency_d.csv").write_bytes(text.encode("windows-1251"))
    load_detail_layer(warehouse, tmp_path, [CURRENCIES, ACCOUNTS])
    assert to_multiset(warehouse.read(CURRENCIES)) == to_multiset(
        [(9, jan(1), None, "008", "ЁЖ№")]
    )
    assert warehouse.read(ACCOUNTS).count() == 0


def test_missing_folder_does_not_truncate_postings(bank, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_detail_layer(bank, tmp_path / "nowhere", [POSTINGS])
    assert bank.read(POSTINGS).count() == 3
    assert read_audit_outcomes(bank) == to_multiset(
        [("load ft_posting_f", "FileNotFoundError")]
    )


@pytest.mark.parametrize("load", [load_detail_layer, load_all_or_nothing])
def test_truncating_postings_requires_header_only_file_or_explicit_option(
    bank, tmp_path, load
):
    other_tables = {
        table: rows for table, rows in small_bank.TABLES.items() if table != POSTINGS
    }
    missing_file_dir, blank_file_dir = (
        small_bank.write_delivery(tmp_path / name, other_tables)
        for name in ("absent", "blank")
    )
    (blank_file_dir / "ft_posting_f.csv").write_text("\n")
    initial_version = bank.version(*DETAIL_TABLES)
    for delivery, status in [
        (missing_file_dir, "absent"),
        (blank_file_dir, "no_header"),
    ]:
        with pytest.raises(
            IncompleteDeliveryError, match=f"ft_posting_f.csv: {status}"
        ):
            load(bank, delivery)
    assert bank.reopened().version(*DETAIL_TABLES) == initial_version
    assert [error_code for _, error_code in read_audit_outcomes(bank).elements()] == [
        "58P01"
    ] * 2

    load(bank, missing_file_dir, options=LoadOptions(absent_postings_are_empty=True))
    assert bank.read(POSTINGS).count() == 0
    load(bank, small_bank.write_delivery(blank_file_dir, {POSTINGS: []}))


def test_require_complete_rejects_delivery_with_missing_column(bank, delivery):
    (delivery / "ft_balance_f.csv").write_text(
        "ON_DATE;account_rk;currency_rk\n2017-12-31;1;1"
    )
    initial_version = bank.version(*DETAIL_TABLES)
    with pytest.raises(
        IncompleteDeliveryError, match="missing_column balance_out$"
    ) as exc_info:
        load_detail_layer(bank, delivery, options=LoadOptions(require_complete=True))
    assert list(exc_info.value.statuses.values()) == [
        "missing_column",
        *["complete"] * 5,
    ]
    assert bank.reopened().version(*DETAIL_TABLES) == initial_version
    assert read_audit_outcomes(bank) == to_multiset([("check delivery", "58P01")])


def test_resumed_load_matches_uninterrupted_load(spark, warehouse, delivery, tmp_path):
    for table in (POSTINGS, ACCOUNTS):
        append_lines(delivery, table, "too;short")
    with pytest.raises(InjectedFailure):
        load_detail_layer(FaultInjectingWarehouse(warehouse, ACCOUNTS), delivery)
    resumed = warehouse.reopened()
    assert get_completed_tables(resumed) == [SNAPSHOTS.name, POSTINGS.name]
    posting_parts_at_failure = resumed.parts(POSTINGS)

    append_lines(delivery, SNAPSHOTS, "2018-01-31;4;1;1")
    uninterrupted = Warehouse(spark, tmp_path / "straight")
    snapshot_counts, *other_counts = load_detail_layer(resumed, delivery)
    assert snapshot_counts == LoadCounts("ft_balance_f", 4, 0, 0, 1, 3, 0)
    assert other_counts == load_detail_layer(uninterrupted, delivery)[1:]
    assert resumed.parts(POSTINGS) == posting_parts_at_failure
    tables = (*DETAIL_TABLES, QUARANTINE)
    assert read_tables(resumed, tables) == read_tables(uninterrupted, tables)
    assert get_completed_tables(resumed) == []


def test_strict_load_is_atomic_across_tables(warehouse, delivery):
    append_lines(delivery, SNAPSHOTS, "31.12.2017;1;1;1e3")
    load_all_or_nothing(warehouse, delivery)
    expected = {
        table.name: to_multiset(rows) for table, rows in small_bank.TABLES.items()
    }
    assert read_tables(warehouse) == expected

    append_lines(delivery, POSTINGS, "2018-01-20;1;2;3;4")
    append_lines(delivery, SNAPSHOTS, "31.12.2017;1;1;")
    with pytest.raises(
        DeliveryRejectedError, match="ft_balance_f: 0 bad rows, 1 conflicts"
    ):
        load_all_or_nothing(warehouse, delivery)
    assert read_tables(warehouse) == expected
    assert read_audit_outcomes(warehouse) == to_multiset(
        [("strict load", None), ("strict load", "23000")]
    )


def test_strict_load_commits_nothing_on_write_failure(warehouse, delivery):
    with pytest.raises(InjectedFailure):
        load_all_or_nothing(FaultInjectingWarehouse(warehouse, CURRENCIES), delivery)
    assert not any(read_tables(warehouse.reopened()).values())
