"""Tests for warehouse guarantees: atomic commits, per-partition overwrites and audit logging."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ledgerloom import Warehouse
from ledgerloom.errors import UnknownTableError
from ledgerloom.operators.merge import filter_new_keys, upsert
from ledgerloom.plans import upkeep
from ledgerloom.plans.audit import audit_step
from ledgerloom.tables import ACCOUNTS, AUDIT_LOG, BALANCES, POSTINGS, STANDARD_TABLES
from tests import small_bank
from tests.support import to_multiset, make_df, jan

THREE_DAY_ROWS = [(jan(day), 1, day, day) for day in (1, 2, 3)]


def make_failing_postings(spark):
    """Return postings whose last task fails after the other tasks have written their files."""
    return spark.range(100, numPartitions=4).selectExpr(
        "DATE '2018-01-09' AS oper_date", "100 DIV (99 - id) AS credit_account_rk"
    )


def test_create_tables_adds_empty_typed_tables_and_preserves_existing_data(bank):
    bank.create_tables()
    reopened = bank.reopened()
    assert set(reopened.tables()) == set(STANDARD_TABLES)
    assert reopened.read("dm.dm_account_balance_f").dtypes == [
        (field.name, field.type) for field in BALANCES.fields
    ]
    assert reopened.read("dm_account_balance_f").count() == 0
    assert reopened.read("md_account_d").count() == 4
    with pytest.raises(UnknownTableError):
        reopened.read("ds.dm_account_balance_f")


@pytest.mark.parametrize("attached", [False, True])
def test_replace_days_clears_target_partitions_with_no_new_rows(
    spark, warehouse, tmp_path, attached
):
    small_bank.store_tables(warehouse, tmp_path, {BALANCES: THREE_DAY_ROWS})
    if not attached:
        upkeep.compact_table(warehouse, BALANCES.name)
    parts_before = warehouse.parts(BALANCES)
    snapshot_df = warehouse.read(BALANCES)
    with warehouse.change() as change:
        change.replace_days(
            BALANCES, [jan(2), jan(3)], make_df(spark, BALANCES, [(jan(2), 7, 0, 0)])
        )
    assert to_multiset(warehouse.read(BALANCES)) == to_multiset(
        [THREE_DAY_ROWS[0], (jan(2), 7, 0, 0)]
    )
    assert warehouse.days(BALANCES) == [jan(1), jan(2)]
    assert attached or parts_before[0] in warehouse.parts(BALANCES)
    assert to_multiset(snapshot_df) == to_multiset(THREE_DAY_ROWS)


def test_failed_write_is_rolled_back_and_audited(spark, bank):
    start_time = datetime.now(UTC)
    with pytest.raises(PySparkException), audit_step(bank, "doomed") as change:
        change.truncate(ACCOUNTS)
        change.record_progress("job", 1)
        change.replace(POSTINGS, make_failing_postings(spark))

    reopened = bank.reopened()
    assert to_multiset(reopened.read(POSTINGS)) == to_multiset(
        small_bank.TABLES[POSTINGS]
    )
    assert reopened.read(ACCOUNTS).count() == 4
    assert reopened.progress("job") is None
    (row,) = reopened.read(AUDIT_LOG).toArrow().to_pylist()
    assert (row["log_message"], row["log_err_code"]) == ("doomed", "22012")
    assert "Division by zero" in row["log_err_msg"]
    assert (
        start_time <= row["log_start_time"] < row["log_end_time"] <= datetime.now(UTC)
    )


def test_audit_ids_continue_after_externally_loaded_rows(warehouse, tmp_path):
    timestamp = datetime(2018, 1, 1, tzinfo=UTC)
    small_bank.store_tables(
        warehouse, tmp_path, {AUDIT_LOG: [(41, timestamp, timestamp, "old")]}
    )
    for step in ("first", "second"):
        with audit_step(warehouse.reopened(), step):
            pass
    messages = dict(
        warehouse.reopened().read(AUDIT_LOG).select("log_id", "log_message").collect()
    )
    assert [messages[log_id] for log_id in sorted(messages)] == [
        "old",
        "first",
        "second",
    ]


def test_commit_metadata_size_does_not_grow_with_step_count(warehouse):
    root = Path(warehouse.location.bare_path)
    sizes = set()
    for step in range(100, 140):
        with audit_step(warehouse, "step") as change:
            change.record_progress("job", step)
        sizes.add(sum(file.stat().st_size for file in root.iterdir() if file.is_file()))
    assert len(sizes) == 1
    assert len(list(root.glob("logs/logs_table/*"))) == 1
    assert warehouse.read(AUDIT_LOG).select("log_id").distinct().count() == 40


def test_stale_handle_does_not_overwrite_newer_commit(bank):
    stale_handle = bank.reopened()
    upkeep.truncate_table(bank, ACCOUNTS.name)
    upkeep.truncate_table(stale_handle, POSTINGS.name)
    sizes_df = bank.reopened().sizes([ACCOUNTS, POSTINGS, AUDIT_LOG])
    assert [row_count for _, row_count in sizes_df.collect()] == [0, 0, 2]


def test_catalog_tables_reflect_every_write_mode(spark, bank, tmp_path):
    bank.create_tables()
    bank.expose()
    writer = bank.reopened()

    def query_balances() -> list:
        return sorted(spark.sql("SELECT * FROM dm.dm_account_balance_f").collect())

    assert query_balances() == [] and spark.table("ds.md_account_d").count() == 4
    with audit_step(writer, "fill") as change:
        change.replace(BALANCES, make_df(spark, BALANCES, THREE_DAY_ROWS))
    with audit_step(writer, "rerun") as change:
        change.replace_days(
            BALANCES, [jan(2)], make_df(spark, BALANCES, [(jan(2), 7, 0, 0)])
        )
    assert query_balances() == [THREE_DAY_ROWS[0], (jan(2), 7, 0, 0), THREE_DAY_ROWS[2]]
    with audit_step(writer, "revise") as change:
        revised_df = make_df(spark, BALANCES, [(jan(1), 1, 9, 9), (jan(2), 7, 0, 0)])
        change.revise(BALANCES, revised_df, removed="balance_out = 0")
    assert query_balances() == [(jan(1), 1, 9, 9), THREE_DAY_ROWS[2]]
    assert spark.table("logs.logs_table").count() == 3

    Warehouse(spark, tmp_path / "another").expose()
    assert not spark.catalog.tableExists("dm.dm_account_balance_f")


def test_replace_days_drops_revisions_only_for_replaced_partitions(spark, warehouse):
    for amount in (5, 6):
        rows = [(jan(day), 1, amount, 0) for day in (1, 2, 3)]
        with warehouse.change() as change:
            change.revise(BALANCES, make_df(spark, BALANCES, rows))
    with warehouse.change() as change:
        change.replace_days(
            BALANCES, [jan(2)], make_df(spark, BALANCES, [THREE_DAY_ROWS[1]])
        )
        change.revise(BALANCES, make_df(spark, BALANCES, [(jan(3), 1, 7, 0)]))
    expected = [(jan(1), 1, 6, 0), THREE_DAY_ROWS[1], (jan(3), 1, 7, 0)]
    assert to_multiset(warehouse.reopened().read(BALANCES)) == to_multiset(expected)


def test_append_matches_columns_by_name_and_keeps_null_date_rows(spark, warehouse):
    for _ in range(2):
        with warehouse.change() as change:
            change.append(
                BALANCES, make_df(spark, "extra string, account_rk int", [("x", 5)])
            )
    upkeep.compact_table(warehouse, BALANCES.name)
    assert to_multiset(warehouse.read(BALANCES)) == to_multiset(
        [(None, 5, None, None)] * 2
    )
    assert (len(warehouse.parts(BALANCES)), len(warehouse.unused_folders())) == (1, 2)


def test_clone_copies_schema_without_data(bank):
    upkeep.clone_table(bank, ACCOUNTS.name, "dm.accounts_v2")
    assert bank.table("dm.accounts_v2").fields == ACCOUNTS.fields
    assert bank.read("accounts_v2").count() == 0


def test_clone_stays_registered_after_last_partition_is_cleared(spark, bank):
    upkeep.clone_table(bank, POSTINGS.name, "postings_v2")
    for rows in (small_bank.TABLES[POSTINGS][:1], []):
        with bank.change() as change:
            change.replace_days(
                bank.table("postings_v2"), [jan(9)], make_df(spark, POSTINGS, rows)
            )
        assert bank.reopened().table("postings_v2") == POSTINGS.clone("postings_v2")
        assert to_multiset(bank.read("postings_v2")) == to_multiset(rows)


def test_upsert_overwrites_with_null_and_preserves_omitted_columns(spark):
    target_df = make_df(
        spark, "id int, sent string, kept string", [(1, "a", "x"), (2, "b", "y")]
    )
    source_df = make_df(spark, "id int, sent string", [(2, None), (3, "c")])
    merged_df = upsert(target_df, source_df, ["id"])
    assert to_multiset(merged_df) == to_multiset(
        [(1, "a", "x"), (2, None, "y"), (3, "c", None)]
    )


def test_filter_new_keys_uses_null_safe_equality(spark):
    target_df = make_df(spark, "id int", [(1,), (None,)])
    source_df = make_df(spark, "id int", [(1,), (2,), (None,)])
    assert to_multiset(filter_new_keys(target_df, source_df, ["id"])) == to_multiset(
        [(2,)]
    )
