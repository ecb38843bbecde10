"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from ledgerloom import Books, Period, staging_scope
from ledgerloom.analytics.flows import find_account_clusters
from ledgerloom.analytics.turnover import build_account_statements, get_top_accounts
from ledgerloom.controls.postings import check_double_entry
from ledgerloom.functions.accounts import ASSET
from ledgerloom.models.anomalies import score_postings
from ledgerloom.operators import ordering
from ledgerloom.operators.frames import summarise
from ledgerloom.operators.skew import skew_join
from ledgerloom.plans.upkeep import compact_table
from ledgerloom.sources.scratch import Staged, get_shared_folder
from ledgerloom.tables import ACCOUNTS, POSTINGS
from tests.small_bank import account, store_tables
from tests.support import (
    LARGE_DATA_CONFIG,
    to_multiset,
    make_df,
    jan,
    max_partition_size,
    override_spark_conf,
)

JANUARY = Period(jan(1), jan(31))


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_single_day_read_prunes_other_partitions(bank):
    compact_table(bank, POSTINGS.name)
    files = Books(bank, Period.of_day(jan(9))).turnover.inputFiles()
    assert re.findall(r"oper_date=([\d-]+)", " ".join(files)) == ["2018-01-09"]


def test_form_101_plan_is_jvm_only_with_filter_pushdown_and_column_pruning(
    bank, capsys
):
    plan = capture_plan(Books(bank, JANUARY).form_101([JANUARY]), capsys)
    assert "GreaterThanOrEqual(oper_date,2018-01-01)" in plan
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|ledger_account_name", plan
    )


def test_turnover_rows_are_never_the_broadcast_side(bank, tmp_path, capsys):
    store_tables(
        bank, tmp_path, {ACCOUNTS: [account(key, 11111, ASSET) for key in range(5000)]}
    )
    assert "BuildLeft" not in capture_plan(Books(bank, JANUARY).turnover, capsys)


def test_top_accounts_limit_is_applied_before_ranking_shuffle(bank, capsys):
    plan = capture_plan(get_top_accounts(Books(bank, JANUARY).turnover), capsys)
    assert "row_number(), 10, Partial" in plan


@pytest.fixture
def busy_books(spark, bank, tmp_path):
    """Yield Books where one hot account has a third of the legs, using large-data Spark config."""
    store_tables(
        bank, tmp_path, {ACCOUNTS: [account(key, 11111, ASSET) for key in range(500)]}
    )
    with bank.change() as change:
        postings_df = spark.range(60_000).selectExpr(
            "date_add(DATE '2018-01-01', int(id % 16)) AS oper_date",
            "IF(id % 3 = 0, 1, id % 500) AS credit_account_rk",
            "IF(id % 3 = 1, 1, id % 499) AS debet_account_rk",
            "id AS credit_amount",
            "id AS debet_amount",
        )
        change.replace(POSTINGS, postings_df)
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with override_spark_conf(spark, LARGE_DATA_CONFIG | skew_conf):
        yield Books(bank, JANUARY)


def count_skew_joins(executed_df, capsys) -> int:
    return len(
        re.findall(
            r"\(\d+\) SortMergeJoin\(skew=true\)", capture_plan(executed_df, capsys)
        )
    )


def test_double_entry_check_uses_skew_joins_when_accounts_are_not_broadcast(
    busy_books, capsys
):
    checked_df = check_double_entry(busy_books.valued_postings())
    assert sum(row.postings for row in checked_df.collect()) == 60_000
    assert count_skew_joins(checked_df, capsys) >= 2


def test_scoring_uses_skew_joins_for_account_profiles(busy_books, capsys):
    scored_df = score_postings(busy_books.valued_postings())
    assert scored_df.toArrow().num_rows == 60_000
    assert count_skew_joins(scored_df, capsys) >= 2


def test_scoring_large_input_uses_hash_joins_without_sorting(
    busy_books, capsys, monkeypatch
):
    columns = [
        *POSTINGS.columns,
        "day_surprise",
        "counter_account_surprise",
        "validity_surprise",
    ]
    expected = to_multiset(score_postings(busy_books.valued_postings()).select(columns))
    monkeypatch.setattr("ledgerloom.operators.frames.ROWS_PER_TASK", 60_000)
    valued_df = busy_books.valued_postings(counted=True)
    assert (
        len(re.findall(r"\(\d+\) ShuffledHashJoin", capture_plan(valued_df, capsys)))
        == 2
    )
    scored_df = score_postings(valued_df)
    assert to_multiset(scored_df.toArrow().select(columns)) == expected
    plan = capture_plan(scored_df, capsys)
    assert "Sort" not in plan
    assert len(re.findall(r"\(\d+\) ShuffledHashJoin\(skew=true\)", plan)) == 2


def test_scoring_shuffles_once_per_side_and_is_independent_of_counterparty_bucket_size(
    busy_books, capsys, monkeypatch
):
    valued_df = Staged(busy_books.valued_postings()).rows
    scored_df = score_postings(valued_df)
    assert (
        len(re.findall(r"\(\d+\) SortMergeJoin", capture_plan(scored_df, capsys))) == 2
    )
    monkeypatch.setattr("ledgerloom.models.anomalies._PARTNERS_PER_ROW", 7)
    columns = [*POSTINGS.columns, "counter_account_surprise"]
    assert to_multiset(score_postings(valued_df).select(columns)) == to_multiset(
        scored_df.select(columns)
    )


def test_account_statements_handle_skew_in_join_and_running_totals(
    busy_books, capsys, monkeypatch
):
    staged_dfs = []

    def staged_spy(df, **metrics):
        staged_dfs.append(df)
        return Staged(df, **metrics)

    monkeypatch.setattr(ordering, "Staged", staged_spy)
    statements_df = build_account_statements(
        busy_books.postings,
        busy_books.opening_balances,
        busy_books.account_spans,
        JANUARY,
    )
    assert max_partition_size(statements_df) < 120_000 / 16
    (legs_df,) = staged_dfs
    assert legs_df.toArrow().num_rows == 120_000
    assert count_skew_joins(legs_df, capsys) == 1


def test_large_cluster_size_is_added_without_shuffle(busy_books, capsys):
    clusters_df = find_account_clusters(busy_books.postings)
    assert {row.cluster_size for row in clusters_df.collect()} == {500}
    assert not re.search(r"\bExchange", capture_plan(clusters_df, capsys))


def test_staging_scope_cleans_up_staged_data_on_exit(spark):
    folder = get_shared_folder(spark)
    names_before = folder.names()
    with staging_scope():
        assert Staged(spark.range(3)).rows.count() == 3
        assert len(folder.names()) == len(names_before) + 1
    assert folder.names() == names_before


@pytest.mark.parametrize("hot_keys", [10, 10_000], ids=["hot and cold", "few keys"])
def test_skew_join_keeps_hot_key_distributed_across_partitions(spark, hot_keys):
    keys = [7 if n % 2 else (n or None) for n in range(2000)]
    df = make_df(spark, "key bigint", [(key,) for key in keys]).repartition(8)
    lookup_df = summarise(df, ["key"], "count(*) AS n", "-key AS negated")
    with override_spark_conf(spark, LARGE_DATA_CONFIG):
        joined_df = skew_join(df, lookup_df, "key", "n", hot_keys)
        assert to_multiset(joined_df) == to_multiset(
            (key, key and -key) for key in keys
        )
        assert max_partition_size(joined_df) < 300
