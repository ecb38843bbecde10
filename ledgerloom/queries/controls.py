"""Data quality checks for master data, postings, balances, reports and the audit trail."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.controls import audit_trail, master_data, postings, reconciliation
from ledgerloom.operators import versions
from ledgerloom.operators.validation import validate_rows, good_rows
from ledgerloom.queries.workspace import QUARTER, load_books
from ledgerloom.sources.extracts import read_fields
from ledgerloom.sources.packed_files import REPORT_FILES
from ledgerloom.sources.table_folder import TableFolder
from ledgerloom.sources.text_files import PackedText
from ledgerloom.tables import ACCOUNTS, AUDIT_LOG, FORM_101, SNAPSHOTS


def version_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping version pairs of the same account, currency, rate or ledger code."""
    books = load_books(spark, data_dir)
    return master_data.find_version_overlaps(
        books.accounts, books.currencies, books.rates, books.chart
    )


def account_validity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in account validity and the balance that resets to zero after each gap."""
    books = load_books(spark, data_dir, QUARTER)
    return master_data.find_validity_gaps(books.accounts, books.balance_spans_from_eve)


def account_master_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account versions that are malformed or conflict with the chart of accounts or currency table."""
    books = load_books(spark, data_dir)
    return master_data.find_account_violations(
        books.accounts, books.chart, books.currencies
    )


def account_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the account version history to one row per actual state change."""
    return versions.compact_versions(
        TableFolder(spark, data_dir).read(ACCOUNTS), "account_rk"
    )


def dropped_posting_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posting legs excluded from the turnover mart because their account is unknown or not valid."""
    books = load_books(spark, data_dir)
    return postings.find_dropped_legs(
        books.postings, books.accounts, books.account_spans
    )


def default_rate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the foreign-currency turnover converted at the default exchange rate of 1."""
    books = load_books(spark, data_dir)
    return postings.compute_default_rate_exposure(books.turnover, books.rates)


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates among the stored postings."""
    return postings.find_duplicate_postings(load_books(spark, data_dir).postings)


def double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's debit and credit legs balance in roubles."""
    return postings.check_double_entry(load_books(spark, data_dir).valued_postings())


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to the posting it cancels, if an unmatched original remains."""
    return postings.match_reversals(load_books(spark, data_dir).postings)


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the quarter's source snapshots with the balances computed from postings."""
    books = load_books(spark, data_dir, QUARTER)
    snapshots = books.source.read(SNAPSHOTS, QUARTER.days())
    return reconciliation.reconcile_snapshots(snapshots, books.balance_spans)


def lost_opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find year-end balances not carried into January because of their account's master data."""
    tables = TableFolder(spark, data_dir)
    return reconciliation.find_orphaned_opening_balances(
        tables.read(SNAPSHOTS), tables.read(ACCOUNTS), QUARTER.eve
    )


def form_101_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the quarter's trial balances reconcile, both internally and across months."""
    books = load_books(spark, data_dir, QUARTER)
    return reconciliation.check_report(books.form_101(QUARTER.whole_months()))


def form_101_movement_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the unexplained movement in each of the quarter's trial balance rows by cause."""
    books = load_books(spark, data_dir, QUARTER).staging(
        "turnover", "balance_spans_from_eve"
    )
    months = QUARTER.whole_months()
    spans = books.balance_spans_from_eve
    report = books.form_101(months)
    return reconciliation.build_movement_bridge(
        report, books.turnover, spans, books.accounts, months
    )


def report_file_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in the branch report files that appear to have been edited manually."""
    files = PackedText(TableFolder(spark, data_dir).read(REPORT_FILES))
    valid_rows = good_rows(validate_rows(read_fields(files, FORM_101), FORM_101))
    return reconciliation.find_manual_edits(valid_rows)


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail in chronological order, with each step's duration and outcome."""
    return audit_trail.build_step_history(TableFolder(spark, data_dir).read(AUDIT_LOG))


def audit_step_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run counts, failure counts and durations per step and day."""
    return audit_trail.compute_step_statistics(
        TableFolder(spark, data_dir).read(AUDIT_LOG)
    )


def audit_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each step's streaks of consecutive failures and when it recovered."""
    return audit_trail.find_failure_streaks(
        TableFolder(spark, data_dir).read(AUDIT_LOG)
    )
