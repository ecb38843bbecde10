"""Posting leg statistics whose aggregation state stays small regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.marts.dimensions import with_rate
from ledgerloom.marts.turnover import posting_legs
from ledgerloom.operators.frames import summarise
from ledgerloom.operators.versions import point_in_time_join
from ledgerloom.sources.scratch import Staged

_MONTH_START_EXPR = "trunc(oper_date, 'month') AS month_start"


def estimate_active_accounts(
    postings: DataFrame, spans: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Count legs and estimate distinct accounts per month and ledger code.

    One HyperLogLog sketch is built per month and code, then merged for the cube's totals, which
    have null grouping keys. A precision of 14 bits gives a typical error of 0.8%.
    """
    daily_counts = summarise(
        posting_legs(postings), ["oper_date", "account_rk"], "count(*) AS legs"
    )
    sketches = summarise(
        point_in_time_join(daily_counts, spans, "account_rk", "oper_date"),
        [_MONTH_START_EXPR, "ledger_account"],
        "sum(legs) AS legs",
        f"hll_sketch_agg(account_rk, {sketch_bits}) AS accounts",
    )
    return sketches.cube("month_start", "ledger_account").agg(
        F.expr("sum(legs) AS legs"),
        F.expr("hll_sketch_estimate(hll_union_agg(accounts)) AS active_accounts"),
    )


def estimate_amount_quantiles(
    postings: DataFrame,
    spans: DataFrame,
    rates_by_day: DataFrame,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate the p50, p90 and p99 of absolute leg amounts in roubles per ledger code and side.

    The relative rank error is at most `1 / accuracy`.
    """
    legs = posting_legs(postings).filter("amount IS NOT NULL")
    matched_legs = point_in_time_join(legs, spans, "account_rk", "oper_date")
    abs_amount_expr = "double(abs(amount) * rate)"
    return summarise(
        with_rate(matched_legs, rates_by_day, "oper_date"),
        ["ledger_account", "side"],
        "count(*) AS legs",
        f"percentile_approx({abs_amount_expr}, array(0.5, 0.9, 0.99), {accuracy}) AS sizes",
    ).selectExpr(
        "* EXCEPT (sizes)", "sizes[0] AS p50", "sizes[1] AS p90", "sizes[2] AS p99"
    )


def find_most_active_accounts(
    postings: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find accounts with at least `min_share` of a month's posting legs.

    `estimated_legs` is an exact count: partial aggregation before the shuffle keeps it cheap.
    """
    account_counts = Staged(
        summarise(
            posting_legs(postings),
            [_MONTH_START_EXPR, "account_rk"],
            "count(*) AS estimated_legs",
        )
    ).rows
    monthly_totals = summarise(
        account_counts, ["month_start"], "sum(estimated_legs) AS month_legs"
    )
    # One row per calendar month is always small enough to broadcast.
    return account_counts.join(F.broadcast(monthly_totals), "month_start").filter(
        f"estimated_legs >= {min_share} * month_legs"
    )
