"""Tests for exact change detection after a correction, without shuffling unaffected rows."""

from decimal import Decimal

from ledgerloom.controls.deliveries import find_changed_days
from ledgerloom.controls.reconciliation import (
    diff_balances,
    find_changed_turnover_accounts,
)
from ledgerloom.operators.amounts import pack_decimals, unpacked
from ledgerloom.operators.merge import build_key_filter
from ledgerloom.tables import BALANCES, POSTINGS, TURNOVER
from tests.support import (
    LARGE_DATA_CONFIG,
    to_multiset,
    make_df,
    jan,
    override_spark_conf,
)

MAX_DECIMAL = Decimal("999999999999999.99999999")


def test_decimal_packing_round_trip_is_lossless(spark):
    amounts = [
        None,
        0,
        Decimal("9999999999.99999999"),
        10**10,
        -(10**10),
        MAX_DECIMAL,
        -MAX_DECIMAL,
    ]
    df = make_df(spark, BALANCES, [(jan(1), 1, amount, 5) for amount in amounts])
    unpacked_df = unpacked(pack_decimals(df).repartition(2))
    assert dict(pack_decimals(df).dtypes)["balance_out"] == "decimal(18,8)"
    assert (unpacked_df.dtypes, to_multiset(unpacked_df)) == (
        df.dtypes,
        to_multiset(df),
    )


def test_changed_days_are_detected_despite_checksum_collision(spark):
    unchanged = (jan(1), 1, 2, 5, 5)
    duplicate = (jan(2), 1, 2, 5, 5)
    # The checksum skips nulls, so it can't distinguish a credit-only amount from a debit-only one.
    old_df = make_df(
        spark,
        POSTINGS,
        [unchanged, duplicate, (jan(3), 1, 2, 5, None), (jan(4), 1, 2, 5, 5)],
    )
    new_df = make_df(
        spark, POSTINGS, [unchanged, duplicate, duplicate, (jan(3), 1, 2, None, 5)]
    )
    assert find_changed_days(old_df, new_df) == {jan(2), jan(3), jan(4)}


def test_key_filter_keeps_all_matching_keys_without_shuffle(spark, capsys):
    with override_spark_conf(spark, LARGE_DATA_CONFIG):
        filtered_df = build_key_filter(spark.range(0, 100_000, 100), "id")(
            spark.range(100_000)
        )
        filtered_df.explain()
        ids = {row.id for row in filtered_df.collect()}
    assert "hashpartitioning" not in capsys.readouterr().out
    assert ids >= set(range(0, 100_000, 100)) and len(ids) < 1020


def test_detects_accounts_with_changed_daily_net_turnover(spark):
    unchanged = (jan(1), 1, 5, 5, 0, 0)
    old_rows = [
        unchanged,
        (jan(1), 2, 5, 5, 0, 0),
        (jan(1), 3, 5, 5, 0, 0),
        (jan(1), 4, 5, 5, 0, 0),
    ]
    new_rows = [
        unchanged,
        (jan(2), 2, 5, 5, 0, 0),
        (jan(1), 3, 5, 6, 0, 0),
        (jan(1), 4, 7, 7, 2, 2),
    ]
    changed_df = find_changed_turnover_accounts(
        make_df(spark, TURNOVER, old_rows), make_df(spark, TURNOVER, new_rows)
    )
    assert to_multiset(changed_df) == to_multiset([(2,), (2,), (3,)])


def test_balance_diff_reports_updated_deleted_and_inserted_rows(spark):
    unchanged = [(jan(1), 1, 5, None), (jan(2), 2, 7, 7)]
    old_df = make_df(
        spark, BALANCES, [*unchanged, (jan(2), 1, 5, 5), (jan(3), 1, 6, 6)]
    )
    new_df = make_df(
        spark, BALANCES, [*unchanged, (jan(2), 1, 5, MAX_DECIMAL), (jan(4), 1, 6, 6)]
    )
    expected = [
        (jan(2), 1, 5, 5, 5, MAX_DECIMAL),
        (jan(3), 1, *(6, None) * 2),
        (jan(4), 1, *(None, 6) * 2),
    ]
    for accounts_df in (None, make_df(spark, "account_rk bigint", [(1,)])):
        assert to_multiset(diff_balances(old_df, new_df, accounts_df)) == to_multiset(
            expected
        )
