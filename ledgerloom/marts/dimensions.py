"""Point-in-time views of the account and exchange-rate dimensions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.functions.accounts import DEFAULT_CONVENTIONS, Conventions, debit_sign
from ledgerloom.functions.money import rate_or_default
from ledgerloom.operators.versions import (
    END,
    START,
    get_covering_versions,
    explode_days,
    build_effective_spans,
)
from ledgerloom.periods import Period

# Spark estimates the size of the spans from their source table, but the row count grows with each
# month. Beyond this many months the estimate is too low to safely choose a broadcast join.
_MONTHS_SIZED_WELL = 12


def enrich_accounts(
    accounts: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Add `ledger_account`, `is_rouble` and `debit_sign` to each account version."""
    return accounts.selectExpr(
        "*",
        f"{conventions.ledger_code('account_number')} AS ledger_account",
        f"{conventions.is_rouble('currency_code')} AS is_rouble",
        f"{debit_sign('char_type')} AS debit_sign",
    )


def account_spans(enriched_accounts: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return each account's validity spans in `months`, with ledger code, side and currency."""
    versions = enriched_accounts.select(
        "account_rk",
        START,
        END,
        "ledger_account",
        "is_rouble",
        "debit_sign",
        "currency_rk",
    )
    spans = build_effective_spans(versions, "account_rk", months)
    return spans if len(months) <= _MONTHS_SIZED_WELL else spans.hint("merge")


def daily_rates(rates: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return one row per currency and day with a rate version; `reduced_cource` may be null."""
    versions = rates.select("currency_rk", START, END, "reduced_cource")
    return explode_days(build_effective_spans(versions, "currency_rk", months))


def with_rate(
    df: DataFrame, rates_by_day: DataFrame, date_col: str = "on_date"
) -> DataFrame:
    """Add the exchange `rate` for each row, joining on `currency_rk` and `date_col`.

    When the rate defaults to 1, `rate_gap` records the reason: 'no_rate' or 'null_rate'.
    """
    quotes = rates_by_day.selectExpr(
        "currency_rk", f"on_date AS {date_col}", "reduced_cource", "true AS is_quoted"
    )
    return df.join(quotes, ["currency_rk", date_col], "left").selectExpr(
        "* EXCEPT (reduced_cource, is_quoted)",
        f"{rate_or_default('reduced_cource')} AS rate",
        "CASE WHEN reduced_cource IS NULL THEN IF(is_quoted, 'null_rate', 'no_rate') END"
        " AS rate_gap",
    )


def get_accounts_as_of(
    enriched_accounts: DataFrame, currencies: DataFrame, rates: DataFrame, day: date
) -> DataFrame:
    """Return the accounts valid on `day`, with ledger code, currency class, ISO code and rate."""
    period = Period.of_day(day)
    iso_codes = get_covering_versions(currencies, "currency_rk", period).select(
        "currency_rk", "code_iso_char"
    )
    quotes = get_covering_versions(rates, "currency_rk", period).select(
        "currency_rk", "reduced_cource"
    )
    return (
        get_covering_versions(enriched_accounts, "account_rk", period)
        .join(iso_codes, "currency_rk", "left")
        .join(quotes, "currency_rk", "left")
        .selectExpr(
            "account_rk",
            "account_number",
            "char_type",
            "currency_rk",
            "ledger_account",
            "is_rouble",
            "code_iso_char",
            f"{rate_or_default('reduced_cource')} AS rate",
        )
    )
