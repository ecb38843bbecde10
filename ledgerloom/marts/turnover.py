"""Aggregate postings into daily credit and debit turnover per account."""

from pyspark.sql import DataFrame

from ledgerloom.functions.money import to_roubles, money_sum
from ledgerloom.marts.dimensions import with_rate
from ledgerloom.operators.amounts import pack_decimals, unpacked
from ledgerloom.operators.frames import summarise
from ledgerloom.operators.versions import point_in_time_join

SIDES = ("debet", "credit")
# Accounts with more than this share of the legs are pre-aggregated to avoid shuffle skew.
_HOT_ACCOUNT_MIN_SHARE = 0.001


def posting_legs(postings: DataFrame) -> DataFrame:
    """Explode each posting into two legs: `side`, `account_rk`, `counter_account_rk`, `amount`."""
    return postings.selectExpr(
        "*", "explode(array(true, false)) AS is_debit"
    ).selectExpr(
        "oper_date",
        "is_debit",
        "IF(is_debit, 'debet', 'credit') AS side",
        "IF(is_debit, debet_account_rk, credit_account_rk) AS account_rk",
        "IF(is_debit, credit_account_rk, debet_account_rk) AS counter_account_rk",
        "IF(is_debit, debet_amount, credit_amount) AS amount",
    )


def to_leg_amounts(postings: DataFrame) -> DataFrame:
    """Reshape each posting leg as a turnover row, with a null amount on the opposite side."""
    return posting_legs(postings).selectExpr(
        "oper_date AS on_date",
        "account_rk",
        "IF(is_debit, NULL, amount) AS credit_amount",
        "IF(is_debit, amount, NULL) AS debet_amount",
    )


def sum_daily_amounts(amounts: DataFrame, *extra_group_keys: str) -> DataFrame:
    """Sum `credit_amount` and `debet_amount` per day and account; empty sums default to 0."""
    return summarise(
        amounts,
        ["on_date", "account_rk", *extra_group_keys],
        f"{money_sum('credit_amount')} AS credit_amount",
        f"{money_sum('debet_amount')} AS debet_amount",
    )


def filter_nonzero_turnover(daily_sums: DataFrame) -> DataFrame:
    """Drop account-days where both sums are zero, such as a posting offset by its reversal."""
    return daily_sums.filter("credit_amount != 0 OR debet_amount != 0")


def compute_account_turnover(
    amounts: DataFrame, spans: DataFrame, rates_by_day: DataFrame
) -> DataFrame:
    """Compute turnover for valid accounts from leg amounts, covering all dates in one query plan.

    Each side is summed before currency conversion. Aggregating before any join also reduces a hot
    account to one row per day on the map side. In addition to the mart's columns, each row
    includes that day's account attributes and rate.
    """
    return converted(
        filter_nonzero_turnover(sum_daily_amounts(amounts)), spans, rates_by_day
    )


def preaggregate_hot_accounts(amounts: DataFrame) -> DataFrame:
    """Pre-aggregate the legs of hot accounts to reduce skew, preserving the daily sums.

    Hot accounts are detected in a single pass, and there are at most a thousand of them.
    """
    (hot_keys,) = amounts.freqItems(["account_rk"], _HOT_ACCOUNT_MIN_SHARE).first()
    key_literals = ", ".join(f"{key}L" for key in hot_keys if key is not None)
    is_hot = f"account_rk IN ({key_literals or 'NULL'})"
    non_hot_amounts = amounts.filter(f"({is_hot}) IS NOT TRUE")
    return non_hot_amounts.unionByName(sum_daily_amounts(amounts.filter(is_hot)))


def aggregate_and_convert(
    amounts: DataFrame, spans: DataFrame, rates_by_day: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute daily sums and apply `converted`, sharing one shuffle for the aggregation and join.

    Each account-month goes to one task unaggregated, so hot accounts must be pre-aggregated.
    """
    with_month = pack_decimals(amounts).selectExpr(
        "*", "trunc(on_date, 'month') AS month"
    )
    daily_sums = sum_daily_amounts(
        unpacked(with_month.repartition(num_partitions, "account_rk", "month")), "month"
    )
    return converted(daily_sums, spans, rates_by_day, "month").drop("month")


def converted(
    daily_sums: DataFrame,
    spans: DataFrame,
    rates_by_day: DataFrame,
    month_col: str | None = None,
) -> DataFrame:
    """Filter daily sums to valid accounts and add rouble amounts, account attributes and rate."""
    valid_sums = point_in_time_join(daily_sums, spans, "account_rk", month=month_col)
    return with_rate(valid_sums, rates_by_day).selectExpr(
        "*", *(f"{to_roubles(f'{side}_amount')} AS {side}_amount_rub" for side in SIDES)
    )


def with_leg_values(
    postings: DataFrame, spans: DataFrame, rates_by_day: DataFrame, sides=SIDES
) -> DataFrame:
    """Add `<side>_ledger` and `<side>_rub` to each posting, converting each leg independently.

    Both are null for a leg whose account isn't valid on the posting date. If the postings are
    shuffled, the output is clustered by the first side's account.
    """
    df = pack_decimals(postings)
    for side in reversed(sides):
        join_key = f"{side}_account_rk"
        versions = spans.withColumnRenamed("account_rk", join_key)
        df = point_in_time_join(
            df, versions, join_key, "oper_date", keep_unmatched=True
        ).selectExpr(
            *df.columns,
            f"ledger_account AS {side}_ledger",
            f"currency_rk AS {side}_currency",
        )
    # Convert last to keep the rouble amounts out of the shuffles by account.
    df = unpacked(df)
    for side in sides:
        df = df.withColumnRenamed(f"{side}_currency", "currency_rk")
        df = with_rate(df, rates_by_day, "oper_date").selectExpr(
            "* EXCEPT (currency_rk, rate, rate_gap)",
            f"IF({side}_ledger IS NULL, NULL, {to_roubles(f'{side}_amount')}) AS {side}_rub",
        )
    added_columns = [
        f"{side}_{suffix}" for side in sides for suffix in ("ledger", "rub")
    ]
    return df.select(*postings.columns, *added_columns)
