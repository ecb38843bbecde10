"""Tests that large jobs minimise shuffle count and row width without changing their results."""

import re
from decimal import Decimal

from ledgerloom import Books, Period
from ledgerloom.controls.reconciliation import diff_balances
from ledgerloom.marts import form_101
from ledgerloom.marts.turnover import to_leg_amounts, preaggregate_hot_accounts
from ledgerloom.operators.amounts import pack_decimals, unpacked
from ledgerloom.operators.validation import deduplicate_rows
from ledgerloom.tables import BALANCES, POSTINGS, TURNOVER
from tests import small_bank
from tests.support import (
    LARGE_DATA_CONFIG,
    to_multiset,
    make_df,
    jan,
    override_spark_conf,
)

JANUARY = Period(jan(1), jan(31))
MAX_DECIMAL = Decimal("999999999999999.99999999")


def get_shuffle_keys(df) -> list[str]:
    """Return the keys of each hash-partitioned shuffle in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\),", re.sub(r"#\d+L?", "", plan)
    )


def test_packed_schema_has_no_wide_decimal_columns(spark):
    df = make_df(
        spark,
        POSTINGS,
        [(jan(1), 1, 2, MAX_DECIMAL, "0.00000001"), (jan(1), 1, 2, None, -MAX_DECIMAL)],
    )
    assert "decimal(23,8)" not in dict(pack_decimals(df).dtypes).values()
    assert to_multiset(unpacked(pack_decimals(df).repartition(2))) == to_multiset(df)


def test_daily_aggregation_and_account_join_share_one_shuffle(spark, bank):
    edge_cases = [
        (jan(20), 1, 2, 5, 5),
        (jan(20), 1, 2, -5, -5),
        (jan(21), 1, None, 10**11, None),
    ]
    legs_df = to_leg_amounts(
        make_df(spark, POSTINGS, [*small_bank.TABLES[POSTINGS], *edge_cases])
    )
    books, days = Books(bank), JANUARY.days()
    with override_spark_conf(spark, LARGE_DATA_CONFIG):
        optimised_df = books.turnover_of(legs_df, days, tasks=3)
        baseline_df = books.turnover_of(legs_df, days)
        assert "account_rk, trunc(on_date, month)" in get_shuffle_keys(baseline_df)
        assert (
            len(get_shuffle_keys(books.summed(legs_df, days, 3)))
            == len(get_shuffle_keys(baseline_df)) - 1
        )
        assert (optimised_df.dtypes, to_multiset(optimised_df)) == (
            baseline_df.dtypes,
            to_multiset(baseline_df),
        )


def test_hot_account_legs_are_preaggregated_before_shuffle(spark):
    postings_df = make_df(
        spark,
        POSTINGS,
        [(jan(1), 1, counterparty, 2, 2) for counterparty in range(2, 3002)],
    )
    preaggregated_df = preaggregate_hot_accounts(to_leg_amounts(postings_df))
    assert to_multiset(preaggregated_df.filter("account_rk = 1")) == to_multiset(
        [(jan(1), 1, 6000, 0)]
    )
    assert preaggregated_df.count() == 3001
    assert preaggregate_hot_accounts(to_leg_amounts(postings_df.limit(0))).isEmpty()


def test_balance_diff_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.operators.frames.ROWS_PER_TASK", 10)
    num_partitions = spark.sparkContext.defaultParallelism + 3
    rows = [(jan(1), key, 5, 5) for key in range(10 * num_partitions)]
    diff_df = diff_balances(
        make_df(spark, BALANCES, rows[1:]), make_df(spark, BALANCES, rows)
    )
    assert len(get_shuffle_keys(diff_df)) == 2
    assert diff_df.rdd.getNumPartitions() == num_partitions
    assert to_multiset(diff_df) == to_multiset([(jan(1), 0, None, 5, None, 5)])


def test_form_101_aggregates_interior_days_of_period_into_one_group(
    spark, bank, monkeypatch
):
    aggregated_dfs = []
    original_summarise = form_101.summarise

    def summarise_spy(*args):
        aggregated_dfs.append(original_summarise(*args))
        return aggregated_dfs[-1]

    monkeypatch.setattr(form_101, "summarise", summarise_spy)
    days = [JANUARY.eve, *JANUARY.days(), jan(1).replace(month=2)]
    turnover_df = make_df(spark, TURNOVER, [(day, 1, 2, 2, 3, 3) for day in days])
    totals_df = form_101.sum_by_ledger_code(
        form_101.union_mart_amounts(turnover_df), Books(bank).accounts, [JANUARY]
    )
    assert to_multiset(totals_df.select("turn_cre_rub", "turn_deb_rub")) == to_multiset(
        [(62, 93)]
    )
    assert aggregated_dfs[0].count() == 5


def test_postings_are_deduplicated_on_packed_columns(spark):
    rows = [
        (jan(1), 1, 2, amount, 5)
        for amount in (None, 0, 5, 10**10, MAX_DECIMAL, MAX_DECIMAL - 1)
    ]
    deduped_df = deduplicate_rows(make_df(spark, POSTINGS, rows * 2), POSTINGS)
    (shuffle_keys,) = get_shuffle_keys(deduped_df)
    assert sorted(shuffle_keys.split(", ")) == sorted(pack_decimals(deduped_df).columns)
    assert (deduped_df.dtypes, to_multiset(deduped_df)) == (
        make_df(spark, POSTINGS, rows).dtypes,
        to_multiset(rows),
    )


def test_revise_returns_dataframe_backed_by_revision_files(spark, warehouse):
    for rows in (
        [(jan(1), 1, 2, 2, 3, 3)],
        [(jan(1), 1, 0, 0, 0, 0), (jan(2), 1, 4, 4, 0, 0)],
    ):
        with warehouse.change() as change:
            written_df = change.revise(
                TURNOVER, make_df(spark, TURNOVER, rows), "credit_amount = 0"
            )
        assert to_multiset(written_df) == to_multiset(rows)
        assert (
            set()
            < set(written_df.inputFiles())
            <= set(warehouse.revisions(TURNOVER).inputFiles())
        )
    assert to_multiset(warehouse.read(TURNOVER)) == to_multiset(
        [(jan(2), 1, 4, 4, 0, 0)]
    )
