"""Queries that profile the delivered extracts and load them into the detail layer."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.controls import deliveries
from ledgerloom.errors import DeliveryRejectedError
from ledgerloom.operators.frames import from_records, union_all
from ledgerloom.operators.validation import good_rows, violations
from ledgerloom.plans import exchange, load
from ledgerloom.queries.workspace import (
    Workspace,
    read_validated_extract,
    read_loadable_rows,
)
from ledgerloom.sources.packed_files import EXTRACT_FILES, RAW_TABLES, with_packed_paths
from ledgerloom.sources.table_folder import TableFolder
from ledgerloom.tables import (
    ACCOUNTS,
    ARCHIVED_POSTINGS,
    CHART,
    CURRENCIES,
    DETAIL_TABLES,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    VIOLATIONS,
    Table,
)


def _load_and_read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse((table,))
    load.load_detail_layer(warehouse, workspace.delivery((table,)), [table])
    return warehouse.read(table)


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the balance extract's corrections and new dates, and return the snapshots."""
    return _load_and_read(spark, data_dir, SNAPSHOTS)


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite all postings with the extract's valid, deduplicated rows and return the result."""
    return _load_and_read(spark, data_dir, POSTINGS)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account extract and return the account versions."""
    return _load_and_read(spark, data_dir, ACCOUNTS)


def load_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the legacy-encoded currency extract, padding its codes, and return the currency versions."""
    return _load_and_read(spark, data_dir, CURRENCIES)


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exchange rate extract and return the rate versions."""
    return _load_and_read(spark, data_dir, RATES)


def load_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the chart of accounts, preserving manually maintained columns."""
    return _load_and_read(spark, data_dir, CHART)


def load_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six extracts and return each table's row counts by load outcome."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse()
    counts = [
        asdict(table_counts)
        for table_counts in load.load_detail_layer(warehouse, workspace.delivery())
    ]
    name_column, *count_columns = counts[0]
    schema = ", ".join(
        [f"{name_column} string", *(f"{column} bigint" for column in count_columns)]
    )
    table_sizes = warehouse.sizes(DETAIL_TABLES, "rows_after")
    return from_records(spark, counts, schema).join(table_sizes, "table_name")


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict load of the original delivery, then of its repaired copy."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse()

    def attempt_load(attempt_no: int, folder: str) -> DataFrame:
        try:
            findings, committed = load.load_all_or_nothing(warehouse, folder), True
        except DeliveryRejectedError as error:
            findings, committed = error.findings, False
        return from_records(
            spark,
            [
                {"attempt": attempt_no, "committed": committed, **asdict(finding)}
                for finding in findings
            ],
            "table_name string, attempt int, rows_bad bigint, conflicting_keys bigint,"
            " committed boolean",
        ).join(warehouse.sizes(DETAIL_TABLES, "rows_after"), "table_name")

    delivery_folder = workspace.delivery()
    repaired_folder = workspace.folder / "repaired"
    first_attempt = attempt_load(1, delivery_folder)
    load.write_repaired_delivery(spark, delivery_folder, repaired_folder)
    return first_attempt.unionByName(attempt_load(2, repaired_folder)).selectExpr(
        "attempt", "* EXCEPT (attempt)"
    )


def extract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the field-level validation failures in all six extracts."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse(())
    violation_dfs = [
        violations(read_validated_extract(workspace.tables, table), table)
        for table in DETAIL_TABLES
    ]
    load.store_violations(warehouse, violation_dfs)
    return warehouse.read(VIOLATIONS).drop("file_path")


def extract_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting values within an extract, which cause a strict load to reject it."""
    tables = TableFolder(spark, data_dir)
    return union_all(
        deliveries.find_key_conflicts(
            good_rows(read_validated_extract(tables, table)), table
        )
        for table in DETAIL_TABLES
        if table.key
    )


def extract_file_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the table, encoding, header and size of each CSV file in the delivery folder and its archive."""
    folder = Workspace(spark, data_dir).unpacked(EXTRACT_FILES)
    return with_packed_paths(
        deliveries.describe_files(folder), "file_path", "table_name"
    )


def archived_postings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all archived posting files into one typed table, with each row's source."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse(())
    exchange.load_posting_archive(warehouse, workspace.unpacked(EXTRACT_FILES))
    return with_packed_paths(warehouse.read(ARCHIVED_POSTINGS), "file_path")


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and distinct values per column in the three large extracts."""
    tables = TableFolder(spark, data_dir)
    return union_all(
        deliveries.profile_columns(tables.read(raw_table), target_table).selectExpr(
            f"'{raw_table.name}' AS table_name", "*"
        )
        for target_table, raw_table in RAW_TABLES.items()
    )


def account_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account versions the delivery would insert or update, with the changed columns."""
    tables = TableFolder(spark, data_dir)
    return deliveries.build_change_feed(
        tables.read(ACCOUNTS), read_loadable_rows(tables, ACCOUNTS), ACCOUNTS
    )


def posting_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise by day the postings that a full refresh would keep, delete and insert."""
    tables = TableFolder(spark, data_dir)
    return deliveries.compute_refresh_diff(
        tables.read(POSTINGS), read_loadable_rows(tables, POSTINGS)
    )
