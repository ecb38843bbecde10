"""Reports on accounts, balances, turnover and posting flows."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import balances, estimates, flows, turnover
from ledgerloom.marts import dimensions
from ledgerloom.queries.workspace import FIRST_WORKING_DAY, QUARTER, load_books


def accounts_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts valid as of 9 January, with ledger code, currency and exchange rate."""
    books = load_books(spark, data_dir)
    return dimensions.get_accounts_as_of(
        books.accounts, books.currencies, books.rates, FIRST_WORKING_DAY
    )


def daily_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover and closing balance per ledger code for each day of the quarter."""
    books = load_books(spark, data_dir, QUARTER)
    return balances.build_daily_trial_balance(books.turnover, books.balance_spans)


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, minimum and maximum daily balance per account and month."""
    return balances.compute_average_daily_balances(
        load_books(spark, data_dir, QUARTER).balance_spans
    )


def currency_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue foreign-currency balances at the quarter's month-end exchange rates."""
    books = load_books(spark, data_dir, QUARTER)
    month_ends = [month.last for month in QUARTER.whole_months()]
    return balances.compute_currency_revaluation(
        books.balance_spans, books.daily_rates, month_ends
    )


def currency_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bank's open position per currency for each day of the quarter."""
    books = load_books(spark, data_dir, QUARTER)
    return balances.compute_currency_position(books.balance_spans, books.daily_rates)


def negative_balance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in the quarter during which an account had a negative balance."""
    return balances.find_negative_balance_periods(
        load_books(spark, data_dir, QUARTER).balance_spans, QUARTER.last
    )


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts open at quarter end with no postings in the quarter's last 30 days."""
    spans = load_books(spark, data_dir, QUARTER).balance_spans
    return balances.find_dormant_accounts(
        spans, load_books(spark, data_dir).postings, QUARTER.last
    )


def balance_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the quarter's positive closing balances into ageing buckets."""
    books = load_books(spark, data_dir, QUARTER).staging("turnover")
    return balances.compute_balance_ageing(
        books.turnover, books.balance_spans, QUARTER.last
    )


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's statement for the quarter."""
    books = load_books(spark, data_dir, QUARTER)
    return turnover.build_account_statements(
        books.postings, books.opening_balances, books.account_spans, QUARTER
    )


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly amount posted between each pair of ledger codes."""
    return turnover.compute_ledger_correspondence(
        load_books(spark, data_dir).valued_postings()
    )


def top_accounts_by_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by turnover per ledger code and month."""
    return turnover.get_top_accounts(load_books(spark, data_dir).turnover)


def posting_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary-unit sample of postings at an interval of five million roubles debited."""
    return turnover.sample_monetary_units(
        load_books(spark, data_dir).valued_postings(["debet"])
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active accounts per ledger code and month, with totals."""
    books = load_books(spark, data_dir)
    return estimates.estimate_active_accounts(books.postings, books.account_spans)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of posting leg amounts per ledger code and side."""
    books = load_books(spark, data_dir)
    return estimates.estimate_amount_quantiles(
        books.postings, books.account_spans, books.daily_rates
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 0.5% of a month's posting legs."""
    return estimates.find_most_active_accounts(load_books(spark, data_dir).postings)


def account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into clusters connected by postings."""
    return flows.find_account_clusters(load_books(spark, data_dir).postings)


def funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the possible destinations of funds from unknown accounts."""
    books = load_books(spark, data_dir)
    return flows.trace_unknown_funds(books.postings, books.accounts)


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the posting graph."""
    return flows.compute_account_pagerank(load_books(spark, data_dir).postings)


def circular_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles of accounts that transfer the same amount within a day."""
    return flows.find_circular_postings(load_books(spark, data_dir).postings)
