"""Reports on turnover and individual postings."""

from pyspark.sql import DataFrame

from ledgerloom.functions.accounts import signed_change
from ledgerloom.functions.money import TOTAL_TYPE, to_money, total_sum
from ledgerloom.marts.turnover import posting_legs
from ledgerloom.operators.frames import summarise
from ledgerloom.operators.ordering import RunningTotal, with_running_totals
from ledgerloom.operators.versions import (
    clip_spans,
    point_in_time_join,
    with_unbroken_since,
)
from ledgerloom.periods import Period
from ledgerloom.sources.scratch import Staged
from ledgerloom.tables import POSTINGS

_RUNNING_TOTAL_TYPE = "decimal(37,8)"


def compute_ledger_correspondence(valued_postings: DataFrame) -> DataFrame:
    """Compute monthly posting counts and totals per pair of debit and credit ledger codes."""
    return summarise(
        valued_postings,
        ["trunc(oper_date, 'month') AS month_start", "debet_ledger", "credit_ledger"],
        "count(*) AS postings",
        f"{total_sum('debet_rub')} AS debet_rub",
        f"{total_sum('credit_rub')} AS credit_rub",
    )


def get_top_accounts(turnover: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top accounts by rouble turnover per month and ledger code, with their share.

    Spark limits each task to `top_n` rows per group before the ranking shuffle. Group totals use a
    separate aggregate because a window over all accounts would prevent that optimization.
    """
    group_keys = ["month_start", "ledger_account"]
    account_totals = summarise(
        turnover,
        ["trunc(on_date, 'month') AS month_start", "ledger_account", "account_rk"],
        f"{total_sum('debet_amount_rub + credit_amount_rub')} AS turnover_rub",
    )
    window_spec = (
        f"PARTITION BY {', '.join(group_keys)} ORDER BY turnover_rub DESC, account_rk"
    )
    return (
        account_totals.selectExpr("*", f"row_number() OVER ({window_spec}) AS position")
        .filter(f"position <= {top_n}")
        .join(
            summarise(account_totals, group_keys, "sum(turnover_rub) AS code_total"),
            group_keys,
        )
        .selectExpr(
            *group_keys,
            "position",
            "account_rk",
            "turnover_rub",
            "try_divide(double(turnover_rub), double(code_total)) AS share",
        )
    )


def build_account_statements(
    postings: DataFrame, opening_balances: DataFrame, spans: DataFrame, period: Period
) -> DataFrame:
    """List each account's posting legs in order, with the counter account and running balance.

    `opening_balances` holds the closing balances of the day before the period. Statements for
    high-volume accounts are split across as many tasks as their size requires.
    """
    brought_forward = opening_balances.selectExpr(
        "account_rk", "date_add(on_date, 1) AS unbroken_since", "balance_out AS opening"
    )
    period_spans = Staged(
        with_unbroken_since(clip_spans(spans, period), "account_rk")
        .join(brought_forward, ["account_rk", "unbroken_since"], "left")
        .select(
            "account_rk",
            "valid_from",
            "valid_to",
            "unbroken_since",
            "debit_sign",
            "opening",
        )
    ).rows
    legs = posting_legs(postings).filter("amount IS NOT NULL")
    entries = point_in_time_join(
        legs, period_spans, "account_rk", "oper_date"
    ).selectExpr("* EXCEPT (side, is_debit)", "NOT is_debit AS is_credit")
    change_expr = signed_change("IF(is_credit, -amount, amount)")
    return with_running_totals(
        entries,
        [
            "account_rk",
            "unbroken_since",
            "oper_date",
            "is_credit",
            "counter_account_rk",
            "amount",
        ],
        RunningTotal("entry_no", "1", ["account_rk"]),
        RunningTotal(
            "moved", change_expr, ["account_rk", "unbroken_since"], _RUNNING_TOTAL_TYPE
        ),
    ).selectExpr(
        "account_rk",
        "entry_no",
        "oper_date",
        "IF(is_credit, 'credit', 'debet') AS side",
        "counter_account_rk",
        "amount",
        f"{to_money('coalesce(opening, 0) + CAST(moved AS decimal(24,8))')} AS balance_after",
    )


def sample_monetary_units(
    valued_postings: DataFrame, interval_rub: int = 5_000_000
) -> DataFrame:
    """Select postings where the running total of debits crosses a multiple of `interval_rub`.

    The sample is deterministic, and larger postings are more likely to be selected.
    """
    population = valued_postings.filter("debet_rub IS NOT NULL").selectExpr(
        *POSTINGS.columns, "abs(debet_rub) AS size_rub"
    )
    previous_total_expr = f"CAST(total AS {_RUNNING_TOTAL_TYPE}) - size_rub"
    return (
        with_running_totals(
            population,
            [
                "oper_date",
                "debet_account_rk",
                "credit_account_rk",
                "debet_amount",
                "credit_amount",
            ],
            RunningTotal("total", "size_rub", type=_RUNNING_TOTAL_TYPE),
        )
        .selectExpr(
            *population.columns,
            f"CAST(total AS {TOTAL_TYPE}) AS cumulative_rub",
            f"total DIV {interval_rub} - ({previous_total_expr}) DIV {interval_rub} AS hits",
        )
        .filter("hits > 0")
    )
