"""Daily closing balances, in the account's currency and in roubles at historical rates.

A day's balance is the previous day's balance plus the day's signed turnover, and resets to zero
after a gap in the account's validity. This is computed as a running sum over each contiguous
validity interval, so any date range needs only one query plan.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.functions.accounts import signed_change
from ledgerloom.functions.literals import date_array, date_literal
from ledgerloom.functions.money import to_roubles, to_money
from ledgerloom.marts.dimensions import with_rate
from ledgerloom.operators.amounts import pack_decimals, unpacked
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.versions import clip_spans, with_unbroken_since
from ledgerloom.periods import Period

# Sort order for an account's events within a day.
_SPAN_BEGINS, _BROUGHT_FORWARD, _TURNOVER = range(3)


def opening_balances(
    snapshots: DataFrame, accounts: DataFrame, rates_by_day: DataFrame
) -> DataFrame:
    """Convert snapshots of known accounts to balance rows, at the snapshot currency's rate.

    Account validity isn't checked, because accounts often start the day after their snapshot.
    """
    matched_snapshots = snapshots.join(
        accounts.select("account_rk"), "account_rk", "left_semi"
    )
    return with_rate(matched_snapshots, rates_by_day).selectExpr(
        "on_date",
        "account_rk",
        "balance_out",
        f"{to_roubles('coalesce(balance_out, 0)')} AS balance_out_rub",
    )


def balance_spans(
    opening: DataFrame,
    turnover: DataFrame,
    spans: DataFrame,
    period: Period,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute the period's balances as constant-balance date spans, with account attributes.

    `opening` holds the balances of the day before the period. Only days with events are shuffled;
    `explode_days` fills in the inactive days afterwards. An account has at most a few rows per
    day here, regardless of its posting count. Spark sizes tasks by these rows, so a caller that
    will explode them can set `num_partitions` explicitly.
    """
    spans = with_unbroken_since(clip_spans(spans, period), "account_rk")
    span_columns = [
        name for name in spans.columns if name not in ("account_rk", "valid_from")
    ]
    attributes = [
        name for name in span_columns if name not in ("valid_to", "unbroken_since")
    ]
    events = union_all(
        [
            spans.selectExpr(
                "account_rk",
                "valid_from AS day",
                f"{_SPAN_BEGINS} AS event",
                *span_columns,
            ),
            opening.selectExpr(
                "account_rk",
                f"{date_literal(period.first)} AS day",
                f"{_BROUGHT_FORWARD} AS event",
                "balance_out AS amount",
                "balance_out_rub AS amount_rub",
            ),
            turnover.selectExpr(
                "account_rk",
                "on_date AS day",
                f"{_TURNOVER} AS event",
                "debet_amount - credit_amount AS amount",
                "debet_amount_rub - credit_amount_rub AS amount_rub",
            ),
        ]
    )
    if num_partitions:
        events = unpacked(
            pack_decimals(events).repartition(num_partitions, "account_rk")
        )
    running_frame = "ORDER BY day, event ROWS UNBOUNDED PRECEDING"
    valid_events = events.selectExpr(
        f"* EXCEPT ({', '.join(span_columns)})",
        *(
            f"last({name}, true) OVER (PARTITION BY account_rk {running_frame}) AS {name}"
            for name in span_columns
        ),
    ).filter("day <= valid_to")

    partition_clause = "PARTITION BY account_rk, unbroken_since"

    def build_running_sum(amount: str) -> str:
        change = f"IF(event = {_TURNOVER}, {signed_change(amount)}, {amount})"
        return to_money(
            f"coalesce(sum({change}) OVER ({partition_clause} {running_frame}), 0)"
        )

    next_event_day = f"lead(day) OVER ({partition_clause} ORDER BY day, event)"
    return valid_events.selectExpr(
        "account_rk",
        "day AS valid_from",
        f"least(valid_to, date_sub({next_event_day}, 1)) AS valid_to",
        f"{build_running_sum('amount')} AS balance_out",
        f"{build_running_sum('amount_rub')} AS balance_out_rub",
        *attributes,
    ).filter("valid_from <= valid_to")


def as_spans(balances: DataFrame) -> DataFrame:
    """Convert daily rows, such as those of the stored mart, to single-day spans."""
    return balances.selectExpr(
        "* EXCEPT (on_date)", "on_date AS valid_from", "on_date AS valid_to"
    )


def get_balances_on_days(spans: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the balance rows for `days` without exploding the spans to every date."""
    return (
        spans.selectExpr(f"explode({date_array(days)}) AS on_date", "*")
        .filter("on_date BETWEEN valid_from AND valid_to")
        .drop("valid_from", "valid_to")
    )
