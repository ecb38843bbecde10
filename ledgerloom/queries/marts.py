"""Queries that populate, recompute and restate the daily marts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.controls.reconciliation import (
    diff_balances,
    find_changed_turnover_accounts,
)
from ledgerloom.functions.money import total_sum
from ledgerloom.operators.frames import summarise, union_all
from ledgerloom.operators.versions import explode_days
from ledgerloom.plans import exchange, marts
from ledgerloom.queries.workspace import (
    FIRST_WORKING_DAY,
    JANUARY,
    QUARTER,
    Workspace,
    load_books,
    read_loadable_rows,
)
from ledgerloom.tables import BALANCES, CONTROL_COLUMNS, MARTS, POSTINGS, TURNOVER


def account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the turnover mart for 9 January."""
    warehouse = Workspace(spark, data_dir).warehouse()
    marts.fill_turnover(warehouse, FIRST_WORKING_DAY)
    return warehouse.read(TURNOVER)


def turnover_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the turnover mart for January in a single run."""
    warehouse = Workspace(spark, data_dir).warehouse()
    marts.fill_turnover(warehouse, JANUARY.first, JANUARY.last)
    return warehouse.read(TURNOVER)


def opening_balance_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the balance mart from the year-end snapshot."""
    warehouse = Workspace(spark, data_dir).warehouse()
    marts.seed_balances(warehouse, JANUARY.eve)
    return warehouse.read(BALANCES)


def account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balances for 1 January from the stored opening balances and that day's turnover."""
    warehouse = Workspace(spark, data_dir).warehouse()
    marts.seed_balances(warehouse, JANUARY.eve)
    marts.fill_turnover(warehouse, JANUARY.first)
    marts.fill_balances(warehouse, JANUARY.first)
    return warehouse.read(BALANCES, [JANUARY.first])


def balance_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the balance mart from the opening day through January."""
    warehouse = Workspace(spark, data_dir).warehouse()
    marts.fill_daily_marts(warehouse, JANUARY)
    return warehouse.read(BALANCES)


def turnover_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full turnover mart after reloading the postings and recomputing only January."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse()
    marts.fill_turnover_days(warehouse, warehouse.days(POSTINGS))
    with warehouse.change() as change:
        change.replace(POSTINGS, read_loadable_rows(workspace.tables, POSTINGS))
    marts.fill_turnover(warehouse, JANUARY.first, JANUARY.last)
    return warehouse.read(TURNOVER)


def late_posting_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate January's postings from the extract and return the quarter's changed balances."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse()
    marts.fill_daily_marts(warehouse, QUARTER)
    before = warehouse.reopened()
    restated_days = marts.restate_postings(
        warehouse, read_loadable_rows(workspace.tables, POSTINGS), JANUARY
    )
    changed_accounts = find_changed_turnover_accounts(
        *(w.read(TURNOVER, JANUARY.days()) for w in (before, warehouse))
    )
    return diff_balances(
        before.read(BALANCES, restated_days),
        warehouse.read(BALANCES, restated_days),
        changed_accounts,
    )


def ordered_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sorted, numbered listing of balances from the opening day through January."""
    balances = explode_days(load_books(spark, data_dir, JANUARY).balance_spans_from_eve)
    return exchange.write_balance_listing(
        balances, Workspace(spark, data_dir).folder / "listing"
    )


def rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate January's three marts, rebuild them for the quarter and return row counts and control totals."""
    warehouse = Workspace(spark, data_dir).warehouse()
    marts.fill_all_marts(warehouse, JANUARY)
    initial_counts = warehouse.sizes(MARTS, "rows_before")
    marts.truncate_marts(warehouse)
    truncated_counts = warehouse.sizes(MARTS, "rows_emptied")
    marts.fill_all_marts(warehouse, QUARTER)
    rebuilt_totals = union_all(
        summarise(
            warehouse.read(mart),
            [],
            f"'{mart.name}' AS table_name",
            "count(*) AS rows_after",
            f"{total_sum(CONTROL_COLUMNS[mart])} AS control_sum",
        )
        for mart in MARTS
    )
    return initial_counts.join(truncated_counts, "table_name").join(
        rebuilt_totals, "table_name"
    )
