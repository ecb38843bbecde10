"""Intermediate mart results, for tracing a reported value back to its source."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.marts import form_101
from ledgerloom.marts.dimensions import with_rate
from ledgerloom.marts.turnover import sum_daily_amounts, to_leg_amounts
from ledgerloom.operators.versions import get_covering_versions, explode_days
from ledgerloom.queries.workspace import JANUARY, QUARTER, load_books


def sum_posting_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum credits and debits per account and day, before applying validity filters and rates."""
    return sum_daily_amounts(to_leg_amounts(load_books(spark, data_dir).postings))


def account_day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's valid days in the quarter, with the effective code, sign and rate."""
    books = load_books(spark, data_dir, QUARTER)
    return with_rate(explode_days(books.account_spans), books.daily_rates).select(
        "on_date",
        "account_rk",
        "ledger_account",
        "is_rouble",
        "debit_sign",
        "currency_rk",
        "rate",
    )


def covers_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version that covers all of January, for each account that has one."""
    return get_covering_versions(
        load_books(spark, data_dir).accounts, "account_rk", JANUARY
    ).drop("debit_sign")


def ledger_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each month's reported codes to their chart of accounts entries."""
    books = load_books(spark, data_dir)
    months = QUARTER.whole_months()
    chart_entries = form_101.get_chart_entries(books.chart, months)
    return form_101.get_reported_codes(books.accounts, months).join(
        chart_entries, form_101.REPORT_KEY, "left"
    )
