"""Reports on daily balances.

The reports take `balance_spans` from `Books` or `StoredBooks`. A span covers a date range with an
unchanged balance, so no report needs to expand to one row per account per day.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame

from ledgerloom.functions.literals import date_literal
from ledgerloom.functions.money import to_roubles, to_money, money_sum
from ledgerloom.marts.balances import get_balances_on_days
from ledgerloom.marts.dimensions import with_rate
from ledgerloom.marts.turnover import posting_legs
from ledgerloom.operators.frames import summarise, union_all
from ledgerloom.operators.versions import explode_days, with_unbroken_since


def compute_average_daily_balances(balance_spans: DataFrame) -> DataFrame:
    """Compute the average, minimum and maximum daily balance per account and month."""

    def weighted_average(column: str) -> str:
        return to_money(
            f"CAST(sum({column} * span_days) AS decimal(25,8)) / int(sum(span_days))"
        )

    return summarise(
        balance_spans.selectExpr(
            "*", "datediff(valid_to, valid_from) + 1 AS span_days"
        ),
        ["trunc(valid_from, 'month') AS month_start", "account_rk"],
        "int(sum(span_days)) AS days",
        f"{weighted_average('balance_out')} AS average_balance",
        f"{weighted_average('balance_out_rub')} AS average_balance_rub",
        "min(balance_out) AS min_balance",
        "max(balance_out) AS max_balance",
    )


def build_daily_trial_balance(
    turnover: DataFrame, balance_spans: DataFrame
) -> DataFrame:
    """Compute daily turnover and closing balance per ledger code.

    Accounts are mapped to ledger codes using the account version effective on each day.
    """
    group_keys = ["on_date", "ledger_account"]
    amounts = union_all(
        [
            _compute_daily_subtotals(
                balance_spans, ["ledger_account"], "balance_out_rub"
            ),
            turnover.select(*group_keys, "debet_amount_rub", "credit_amount_rub"),
        ]
    )
    return summarise(
        amounts,
        group_keys,
        "sum(accounts) AS accounts",
        f"{money_sum('debet_amount_rub')} AS turn_deb_total",
        f"{money_sum('credit_amount_rub')} AS turn_cre_total",
        f"{money_sum('balance')} AS balance_out_total",
    )


def compute_currency_revaluation(
    balance_spans: DataFrame, rates_by_day: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Revalue foreign currency balances on `days` and compare with historical rouble amounts."""
    foreign_balances = get_balances_on_days(balance_spans.filter("NOT is_rouble"), days)
    revalued_expr = to_roubles("balance_out")
    return with_rate(foreign_balances, rates_by_day).selectExpr(
        "on_date",
        "account_rk",
        "currency_rk",
        "rate",
        "rate_gap IS NOT NULL AS rate_defaulted",
        "balance_out",
        "balance_out_rub",
        f"{revalued_expr} AS revalued_rub",
        f"{to_money(f'{revalued_expr} - balance_out_rub')} AS difference_rub",
    )


def compute_currency_position(
    balance_spans: DataFrame, rates_by_day: DataFrame
) -> DataFrame:
    """Compute each currency's daily open position (assets less liabilities) and rouble value."""
    positions = summarise(
        _compute_daily_subtotals(
            balance_spans, ["currency_rk", "debit_sign"], "balance_out"
        ),
        ["on_date", "currency_rk"],
        f"{money_sum('balance', 'debit_sign = 1')} AS assets",
        f"{money_sum('balance', 'debit_sign = -1')} AS liabilities",
        f"{money_sum('balance', 'debit_sign = 0')} AS unclassified",
    ).selectExpr("*", f"{to_money('assets - liabilities')} AS net_position")
    return with_rate(positions, rates_by_day).selectExpr(
        *positions.columns, f"{to_roubles('net_position')} AS net_position_rub"
    )


def find_negative_balance_periods(
    balance_spans: DataFrame, last_day: date
) -> DataFrame:
    """Find each account's contiguous negative balance periods and the minimum balance in each."""
    return summarise(
        with_unbroken_since(balance_spans.filter("balance_out < 0"), "account_rk"),
        ["account_rk", "unbroken_since AS first_date"],
        "max(valid_to) AS last_date",
        "min(struct(balance_out, valid_from)) AS lowest",
    ).selectExpr(
        "account_rk",
        "first_date",
        "last_date",
        "datediff(last_date, first_date) + 1 AS days",
        "lowest.balance_out AS lowest_balance",
        "lowest.valid_from AS lowest_date",
        f"last_date = {date_literal(last_day)} AS still_open",
    )


def find_dormant_accounts(
    balance_spans: DataFrame,
    postings: DataFrame,
    as_of_date: date,
    min_idle_days: int = 30,
) -> DataFrame:
    """Find open accounts with no postings in the last `min_idle_days` days, with their balances."""
    as_of_literal = date_literal(as_of_date)
    last_activity = summarise(
        posting_legs(postings.filter(f"oper_date <= {as_of_literal}")),
        ["account_rk"],
        "max(oper_date) AS last_posting_date",
    )
    return (
        get_balances_on_days(balance_spans, [as_of_date])
        .join(last_activity, "account_rk", "left")
        .selectExpr(
            "account_rk",
            "last_posting_date",
            f"datediff({as_of_literal}, last_posting_date) AS idle_days",
            "balance_out",
            "balance_out_rub",
        )
        .filter(f"idle_days IS NULL OR idle_days >= {min_idle_days}")
    )


def compute_balance_ageing(
    turnover: DataFrame,
    balance_spans: DataFrame,
    as_of_date: date,
    bucket_starts: Sequence[int] = (0, 7, 30, 60),
) -> DataFrame:
    """Split positive balances into buckets by age in days, assuming FIFO outflows.

    The amount under a given age is the total inflow in that window, capped at the balance.
    """
    inflow_expr = (
        "CASE debit_sign WHEN 1 THEN debet_amount WHEN -1 THEN credit_amount END"
    )

    def lookback_condition(age: int) -> str:
        start_literal = date_literal(as_of_date - timedelta(age - 1))
        return f"on_date BETWEEN {start_literal} AND {date_literal(as_of_date)}"

    def amount_under_age(age: int) -> str:
        return f"least(balance_out, coalesce(inflow_{age}, 0))" if age else "0"

    inflows = summarise(
        turnover.selectExpr(
            "account_rk", "on_date", f"greatest({inflow_expr}, 0) AS inflow"
        ),
        ["account_rk"],
        *(
            f"{money_sum('inflow', lookback_condition(age))} AS inflow_{age}"
            for age in bucket_starts
            if age
        ),
    )
    bucket_exprs = [
        f"{to_money(f'{amount_under_age(stop)} - {amount_under_age(start)}')} AS age_{start}_{stop - 1}"
        for start, stop in pairwise(bucket_starts)
    ]
    last_start = bucket_starts[-1]
    last_bucket_expr = f"{to_money(f'balance_out - {amount_under_age(last_start)}')} AS age_{last_start}_plus"
    return (
        get_balances_on_days(balance_spans.filter("balance_out > 0"), [as_of_date])
        .join(inflows, "account_rk", "left")
        .selectExpr("account_rk", "balance_out", *bucket_exprs, last_bucket_expr)
    )


def _compute_daily_subtotals(
    balance_spans: DataFrame, group_keys: Sequence[str], balance_column: str
) -> DataFrame:
    """Compute partial daily aggregates of `accounts` and `balance`.

    Spans with the same group keys and date range are aggregated before being exploded into days.
    """
    agg_exprs = ("count(*) AS accounts", f"sum({balance_column}) AS balance")
    return explode_days(
        summarise(balance_spans, [*group_keys, "valid_from", "valid_to"], *agg_exprs)
    )
