"""Checks on accounts, currencies, rates and the chart of accounts beyond key constraints."""

from pyspark.sql import DataFrame

from ledgerloom.operators import versions
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.merge import latest_per_key
from ledgerloom.operators.versions import END, START
from ledgerloom.tables import ACCOUNTS, CHART, CURRENCIES, RATES

# Maps each rule name to a SQL condition that is true when an account version violates it.
_ACCOUNT_RULES = {
    "number_format": r"account_number NOT RLIKE r'^[0-9]{20}\z'",
    "unknown_side": "debit_sign = 0",
    "inverted_dates": f"{END} < {START}",
    "unknown_ledger": "in_chart IS NULL",
    "side_mismatch": "debit_sign != 0 AND char_type != characteristic",
    "unknown_currency": "currency_known IS NULL",
    "code_mismatch": "currency_known AND code_known IS NULL",
}


def find_version_overlaps(
    accounts: DataFrame, currencies: DataFrame, rates: DataFrame, chart: DataFrame
) -> DataFrame:
    """Find pairs of overlapping versions of the same account, currency, rate or ledger code."""
    all_versions = union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{key_column} AS entity_id",
            f"{start_column} AS {START}",
            f"{end_column} AS {END}",
        )
        for df, table, key_column, start_column, end_column in (
            (accounts, ACCOUNTS, "account_rk", START, END),
            (currencies, CURRENCIES, "currency_rk", START, END),
            (rates, RATES, "currency_rk", START, END),
            (chart, CHART, "ledger_account", "start_date", "end_date"),
        )
    )
    return versions.find_overlaps(all_versions, ["table_name", "entity_id"])


def find_validity_gaps(accounts: DataFrame, balance_spans: DataFrame) -> DataFrame:
    """Find gaps between account validity periods, with the rouble balance lost at each gap."""
    gaps = versions.find_gaps(accounts, "account_rk")
    balances = balance_spans.selectExpr(
        "account_rk", "valid_from", "valid_to", "balance_out_rub AS lost_balance_rub"
    )
    day_before_gap = "date_sub(gap_start, 1)"
    return versions.point_in_time_join(
        gaps, balances, "account_rk", day_before_gap, keep_unmatched=True
    )


def find_account_violations(
    accounts: DataFrame, chart: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Validate enriched account versions, returning one row per version and violated rule.

    Each lookup is deduplicated on its join key to prevent join fan-out.
    """
    ledger_sides = latest_per_key(
        chart.select("ledger_account", "start_date", "characteristic"),
        ["ledger_account"],
        ["start_date"],
    ).selectExpr(
        "string(ledger_account) AS ledger_account", "characteristic", "true AS in_chart"
    )
    known_currencies = currencies.selectExpr(
        "currency_rk", "true AS currency_known"
    ).distinct()
    known_codes = currencies.selectExpr(
        "currency_rk", "currency_code", "true AS code_known"
    ).distinct()
    violation_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in _ACCOUNT_RULES.items()
    )
    return (
        accounts.join(ledger_sides, "ledger_account", "left")
        .join(known_currencies, "currency_rk", "left")
        .join(known_codes, ["currency_rk", "currency_code"], "left")
        .selectExpr(
            "account_rk",
            START,
            f"explode(array_compact(array({violation_exprs}))) AS rule",
        )
    )
