"""Tests that streams match batch results after each micro-batch, across restarts and replays."""

from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom import Books, Period
from ledgerloom.queries.drills import FaultInjectingWarehouse
from ledgerloom.streaming import revisions
from ledgerloom.streaming.audit_watch import count_steps, get_failing_steps
from ledgerloom.streaming.ingest import (
    TRACKED_SNAPSHOTS,
    ingest_postings,
    merge_snapshots,
)
from ledgerloom.streaming.marts import (
    ClosingBalances,
    MonthlyTurnover,
    stream_postings_to_marts,
)
from ledgerloom.streaming.sink import process_available_batches
from ledgerloom.tables import (
    AUDIT_LOG,
    POSTINGS,
    QUARANTINE,
    RATES,
    STEP_COUNTS,
    TURNOVER,
)
from tests.small_bank import DOLLAR, OPENING_DATE, store_tables
from tests.support import to_multiset, jan, write_parquet

JANUARY = Period(jan(1), jan(31))
MIN_POSITIVE_DECIMAL = Decimal("0.00000001")


def delete_last_checkpoint_commit(warehouse) -> None:
    """Force a replay by simulating a crash between the warehouse and checkpoint commits."""
    last_commit = max(
        Path(warehouse.location.bare_path).glob("_streams/*/commits/[0-9]")
    )
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


def count_rows_written(warehouse, table) -> int:
    """Count all rows written to the table, including superseded ones."""
    table_dir = Path(warehouse.location.bare_path, table.namespace, table.name)
    return sum(
        pq.read_metadata(file).num_rows for file in table_dir.rglob("part-*.parquet")
    )


def test_marts_apply_late_postings_and_reversals_exactly_once(spark, bank, tmp_path):
    input_dir = tmp_path / "inbox"
    store_tables(bank, tmp_path, {RATES: [(OPENING_DATE, jan(31), DOLLAR, "0.5")]})
    balances = ClosingBalances(Books(bank, JANUARY))
    monthly_turnover = MonthlyTurnover(Books(bank, JANUARY))

    def run_stream(warehouse):
        stream = spark.readStream.schema(POSTINGS.ddl).parquet(str(input_dir))
        process_available_batches(
            stream_postings_to_marts(stream, warehouse, [balances, monthly_turnover])
        )
        return warehouse

    write_parquet(
        input_dir,
        POSTINGS,
        [(jan(20), 3, 1, 70, 70), (jan(21), 99, 2, 1, MIN_POSITIVE_DECIMAL)],
    )
    run_stream(bank)
    assert bank.read(TURNOVER).count() == 3
    assert (
        bank.read(balances.table).filter("account_rk = 1").first().balance_out == 1070
    )

    late_postings = [
        (jan(20), 3, 1, -70, -70),
        (jan(21), 99, 2, 1, MIN_POSITIVE_DECIMAL),
        (jan(2), 3, 99, 5, 5),
    ]
    write_parquet(input_dir, POSTINGS, late_postings)
    with pytest.raises(StreamingQueryException):
        run_stream(FaultInjectingWarehouse(bank, monthly_turnover.table))
    assert bank.reopened().read(TURNOVER).count() == 3
    delete_last_checkpoint_commit(run_stream(bank.reopened()))
    recovered = run_stream(bank.reopened())

    # Converting the two tiny legs to roubles in separate micro-batches would round up twice.
    assert to_multiset(recovered.read(TURNOVER)) == to_multiset(
        [
            (jan(2), 3, 5, 5, 0, 0),
            (jan(21), 2, 0, 0, 2 * MIN_POSITIVE_DECIMAL, MIN_POSITIVE_DECIMAL),
        ]
    )
    assert to_multiset(recovered.read(balances.table)) == to_multiset(
        [
            (1, 1000, 1000),
            (2, 10 + 2 * MIN_POSITIVE_DECIMAL, 5 + MIN_POSITIVE_DECIMAL),
            (3, 505, 505),
            (4, 0, 0),
        ]
    )
    totals_df = recovered.read(monthly_turnover.table).select(
        "ledger_account", "turn_deb_val", "turn_cre_total"
    )
    assert to_multiset(totals_df) == to_multiset(
        [("11111", MIN_POSITIVE_DECIMAL, 0), ("22222", 0, 5), ("33333", 0, 0)]
    )


def test_ingest_deduplicates_across_files_and_quarantines_once(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    header = ";".join(POSTINGS.columns)
    input_dir.mkdir()
    (input_dir / "monday.csv").write_text(f"{header}\n2018-01-01;1;2;5;\n")
    process_available_batches(ingest_postings(warehouse, input_dir))
    duplicate_line = "01.01.2018;1;2;5.0;NaN"
    undated_line = ";1;2;;"
    new_line = "02.01.2018;1;2;6;6"
    (input_dir / "tuesday.csv").write_text(
        "\n".join([header, duplicate_line, undated_line, new_line])
    )
    process_available_batches(ingest_postings(warehouse, input_dir))
    delete_last_checkpoint_commit(warehouse)
    process_available_batches(ingest_postings(warehouse, input_dir))

    assert to_multiset(warehouse.read(POSTINGS)) == to_multiset(
        [(jan(1), 1, 2, 5, None), (jan(2), 1, 2, 6, 6)]
    )
    quarantined_df = warehouse.read(QUARANTINE).select("file_path", "line_no", "rule")
    assert to_multiset(quarantined_df) == to_multiset(
        [("inbox/tuesday.csv", 3, "missing")]
    )


def test_snapshot_merge_ignores_late_update_with_lower_line_number(bank, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, lines in {"first": ["20;1;"], "second": ["10;1;7", "11;2;8"]}.items():
        body = "".join(f"\n31.12.2017;{line}" for line in lines)
        (input_dir / f"{name}.csv").write_text(
            "on_date;line_no;account_rk;balance_out" + body
        )
        process_available_batches(merge_snapshots(bank, input_dir))
    assert to_multiset(bank.read(TRACKED_SNAPSHOTS).drop("on_date")) == to_multiset(
        [(1, None, None, 20), (2, None, 8, 11), (3, 1, 500, None)]
    )
    assert count_rows_written(bank, TRACKED_SNAPSHOTS) == 3


def test_late_posting_writes_only_affected_keys_until_compaction(
    spark, bank, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    downstream_marts = [
        ClosingBalances(Books(bank, JANUARY)),
        MonthlyTurnover(Books(bank, JANUARY)),
    ]
    tables = [TURNOVER, *(mart.table for mart in downstream_marts)]

    def stream_and_count_writes(postings) -> list[int]:
        counts_before = [count_rows_written(bank, table) for table in tables]
        write_parquet(input_dir, POSTINGS, postings)
        stream = spark.readStream.schema(POSTINGS.ddl).parquet(str(input_dir))
        process_available_batches(
            stream_postings_to_marts(stream, bank, downstream_marts)
        )
        return [
            count_rows_written(bank, table) - n
            for table, n in zip(tables, counts_before, strict=True)
        ]

    stream_and_count_writes(
        [
            (jan(day), *account_pair, 1, 1)
            for day in range(1, 31)
            for account_pair in ((3, 1), (4, 2))
        ]
    )
    assert stream_and_count_writes([(jan(5), 3, 1, 7, 7)]) == [2, 2, 2]
    monkeypatch.setattr(revisions, "MOST_REVISIONS", 2)
    stream_and_count_writes([(jan(5), 3, 1, -8, -8)])

    assert [
        sum(part.is_revision for part in bank.parts(table)) for table in tables
    ] == [1, 1, 1]
    assert bank.read(TURNOVER).count() == 4 * 30 - 2
    closing_df = (
        bank.reopened().read("dm_closing_balance_20180131").drop("balance_out_rub")
    )
    assert to_multiset(closing_df) == to_multiset(
        [(1, 1029), (2, 40), (3, 529), (4, 30)]
    )


def test_downstream_marts_do_not_rescan_turnover_table(spark, bank, tmp_path):
    input_dir, files_read = tmp_path / "inbox", []

    class ClosingBalancesSpy(ClosingBalances):
        def changes(self, turnover):
            files_read.extend(turnover.inputFiles())
            return super().changes(turnover)

    mart = ClosingBalancesSpy(Books(bank, JANUARY))
    for amount in (7, 10**12):
        write_parquet(input_dir, POSTINGS, [(jan(5), 3, 1, amount, amount)])
    reader = spark.readStream.schema(POSTINGS.ddl).option("maxFilesPerTrigger", 1)
    process_available_batches(
        stream_postings_to_marts(reader.parquet(str(input_dir)), bank, [mart])
    )
    assert files_read and not any(TURNOVER.name in file for file in files_read)
    assert (
        bank.read(mart.table).filter("account_rk = 1").first().balance_out
        == 10**12 + 1007
    )


def test_step_counts_are_correct_after_failure_and_replay(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"

    def utc_time(hour: int, minute: int) -> datetime:
        return datetime(2018, 1, 1, hour, minute, tzinfo=UTC)

    def run_stream(target):
        process_available_batches(
            count_steps(
                spark.readStream.schema(AUDIT_LOG.ddl).parquet(str(input_dir)), target
            )
        )
        return target

    successful_steps = [
        (1, utc_time(10, 50), utc_time(11, 0), "load"),
        (2, utc_time(20, 0), utc_time(20, 1), "load"),
    ]
    write_parquet(input_dir, AUDIT_LOG, successful_steps)
    run_stream(warehouse)
    write_parquet(
        input_dir, AUDIT_LOG, [(3, utc_time(10, 15), utc_time(10, 16), "load", "22001")]
    )
    with pytest.raises(StreamingQueryException):
        run_stream(FaultInjectingWarehouse(warehouse, STEP_COUNTS))
    assert get_failing_steps(warehouse.reopened()).count() == 0
    delete_last_checkpoint_commit(run_stream(warehouse.reopened()))

    runs_per_window = {
        utc_time(9, 30): 1,
        utc_time(9, 45): 1,
        utc_time(10, 0): 2,
        utc_time(10, 15): 2,
    }
    assert to_multiset(
        get_failing_steps(run_stream(warehouse.reopened()))
    ) == to_multiset(
        (start, "load", count, 1, utc_time(10, 15))
        for start, count in runs_per_window.items()
    )
    assert count_rows_written(warehouse, STEP_COUNTS) == 8 + 4 + 4
