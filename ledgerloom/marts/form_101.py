"""Form 101, the trial balance: opening balance, turnover and closing balance per ledger code.

All amounts are in roubles. `_rub` columns sum the rouble accounts and `_val` columns sum the
foreign-currency accounts. Functions that take several periods read the marts only once.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from typing import Literal

from pyspark.sql import DataFrame

from ledgerloom.functions.literals import date_literal, range_contains_any_day
from ledgerloom.functions.money import to_money, money_sum, total_sum
from ledgerloom.marts.balances import as_spans
from ledgerloom.operators.amounts import pack_decimals, unpacked
from ledgerloom.operators.frames import summarise, union_all
from ledgerloom.operators.merge import latest_per_key
from ledgerloom.operators.versions import END, START
from ledgerloom.periods import ONE_DAY, Period
from ledgerloom.tables import FORM_101, REPORT_MEASURES

# 'first_day' reproduces older filings, which took the closing balance of foreign-currency accounts
# from the period's first day.
ForeignClosing = Literal["last_day", "first_day"]
_CLOSING_DATE_COLUMNS = {"last_day": "to_date", "first_day": "from_date"}

REPORT_KEY = list(FORM_101.key)
_ACCOUNT_SPAN_COLUMNS = ("account_rk", "valid_from", "valid_to")

# Hierarchy levels of the chart of accounts, and the grouping column each adds to its parent level.
_ROLLUP_LEVELS = {
    "bank": "characteristic",
    "chapter": "chapter",
    "section": "section_number",
    "group": "ledger1_account",
}


def get_required_balance_days(
    periods: Sequence[Period], foreign_closing: ForeignClosing = "last_day"
) -> list[date]:
    """Return the balance mart dates needed to report on `periods`."""
    days = {day for period in periods for day in (period.eve, period.last)}
    if foreign_closing == "first_day":
        days.update(period.first for period in periods)
    return sorted(days)


def form_101(
    turnover: DataFrame,
    balance_spans: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    periods: Sequence[Period],
    foreign_closing: ForeignClosing = "last_day",
) -> DataFrame:
    """Build one row per period and reported ledger code. `accounts` must already be enriched."""
    days = get_required_balance_days(periods, foreign_closing)
    required_spans = balance_spans.filter(
        range_contains_any_day("valid_from", "valid_to", days)
    )
    sums = sum_by_ledger_code(
        union_mart_amounts(turnover, required_spans), accounts, periods, foreign_closing
    )
    return (
        get_reported_codes(accounts, periods)
        .join(get_chart_entries(chart, periods), REPORT_KEY, "left")
        .join(sums, REPORT_KEY, "left")
        .selectExpr(*FORM_101.columns[:5], *build_measure_columns(REPORT_MEASURES))
    )


def get_reported_codes(accounts: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return, per period, the ledger codes with an account version covering the entire period."""
    return (
        accounts.selectExpr("*", _explode_periods(periods))
        .filter(f"{START} <= from_date AND {END} >= to_date")
        .select(*REPORT_KEY)
        .distinct()
    )


def get_chart_entries(chart: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return, per period and code, the latest-starting chart entry covering the entire period."""
    covering_entries = chart.selectExpr(
        "CAST(ledger_account AS string) AS ledger_account",
        "start_date",
        "end_date",
        *_ROLLUP_LEVELS.values(),
        _explode_periods(periods),
    ).filter("start_date <= from_date AND end_date >= to_date")
    return latest_per_key(covering_entries, REPORT_KEY, ["start_date"]).drop(
        "start_date", "end_date"
    )


def get_reporting_versions(accounts: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return each account's reporting ledger code and currency class, regardless of validity.

    Use the latest version starting on or before the period end, falling back to the earliest. A
    row applies to periods ending between `ends_from` and `ends_to`, so most accounts need only one.
    """
    period_ends = [period.last for period in periods]
    window_spec = f"PARTITION BY account_rk ORDER BY {START}"
    effective_from = f"IF(row_number() OVER ({window_spec}) = 1, NULL, {START})"
    effective_to = f"date_sub(lead({START}) OVER ({window_spec}), 1)"
    return accounts.selectExpr(
        "account_rk",
        "ledger_account",
        "is_rouble",
        f"greatest({effective_from}, {date_literal(min(period_ends))}) AS ends_from",
        f"least({effective_to}, {date_literal(max(period_ends))}) AS ends_to",
    ).filter("ends_from <= ends_to")


def union_mart_amounts(
    turnover: DataFrame, balance_spans: DataFrame | None = None
) -> DataFrame:
    """Union the daily marts' rouble amounts as spans with `debit`, `credit` and `balance`."""
    amounts = as_spans(turnover).selectExpr(
        *_ACCOUNT_SPAN_COLUMNS,
        "debet_amount_rub AS debit",
        "credit_amount_rub AS credit",
        f"{to_money('NULL')} AS balance",
    )
    if balance_spans is None:
        return amounts
    return union_all(
        [
            amounts,
            balance_spans.selectExpr(*_ACCOUNT_SPAN_COLUMNS, "balance_out_rub balance"),
        ]
    )


def sum_by_ledger_code(
    amounts: DataFrame,
    accounts: DataFrame,
    periods: Sequence[Period],
    foreign_closing: ForeignClosing = "last_day",
) -> DataFrame:
    """Aggregate `union_mart_amounts` output into `_rub` and `_val` sums per period and ledger code.

    Empty sums are null. Amounts are pre-aggregated by code and date, so only that small result is
    exploded per period.
    """
    packed = pack_decimals(_merge_equivalent_days(amounts, periods))
    per_span = summarise(
        unpacked(packed.join(get_reporting_versions(accounts, periods), "account_rk")),
        [
            "ledger_account",
            "is_rouble",
            "ends_from",
            "ends_to",
            "valid_from",
            "valid_to",
        ],
        *(f"sum({amount}) AS {amount}" for amount in ("debit", "credit", "balance")),
    )
    per_period = per_span.selectExpr("*", _explode_periods(periods)).filter(
        "to_date BETWEEN ends_from AND ends_to"
        " AND valid_from <= to_date AND valid_to >= date_sub(from_date, 1)"
    )
    agg_exprs = []
    for suffix, currency_filter, closing_date_col in (
        ("rub", "is_rouble", "to_date"),
        ("val", "NOT is_rouble", _CLOSING_DATE_COLUMNS[foreign_closing]),
    ):
        for measure, amount, date_filter in (
            ("balance_in", "balance", "valid_from < from_date"),
            ("turn_deb", "debit", "valid_from >= from_date"),
            ("turn_cre", "credit", "valid_from >= from_date"),
            (
                "balance_out",
                "balance",
                f"{closing_date_col} BETWEEN valid_from AND valid_to",
            ),
        ):
            condition = f"{currency_filter} AND {date_filter}"
            agg_exprs.append(
                f"sum({amount}) FILTER (WHERE {condition}) AS {measure}_{suffix}"
            )
    return summarise(per_period, REPORT_KEY, *agg_exprs)


def build_measure_columns(measures: Sequence[str]) -> list[str]:
    """Build SQL expressions for each measure's `_rub`, `_val` and `_total` report columns."""
    columns = []
    for measure in measures:
        rub = to_money(f"coalesce({measure}_rub, 0)")
        val = to_money(f"coalesce({measure}_val, 0)")
        exprs = {"rub": rub, "val": val, "total": to_money(f"{rub} + {val}")}
        columns += [f"{expr} AS {measure}_{suffix}" for suffix, expr in exprs.items()]
    return columns


def build_account_detail(
    turnover: DataFrame, balance_spans: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Compute the four report measures per account; `reported` flags codes shown in the report.

    `turnover` and `balance_spans` must be for `period`, the latter including the opening day.
    """

    def build_balance_expr(day: date) -> str:
        covers_day = f"{date_literal(day)} BETWEEN valid_from AND valid_to"
        return f"IF({covers_day}, balance_out_rub, NULL)"

    amounts = union_all(
        [
            balance_spans.selectExpr(
                "account_rk",
                f"{build_balance_expr(period.eve)} AS balance_in",
                f"{build_balance_expr(period.last)} AS balance_out",
            ),
            turnover.selectExpr(
                "account_rk",
                "debet_amount_rub AS turn_deb",
                "credit_amount_rub AS turn_cre",
            ),
        ]
    )
    agg_exprs = [f"{money_sum(measure)} AS {measure}" for measure in REPORT_MEASURES]
    return (
        summarise(amounts, ["account_rk"], *agg_exprs)
        .join(get_reporting_versions(accounts, [period]), "account_rk")
        .join(get_reported_codes(accounts, [period]), "ledger_account", "left")
        .selectExpr(
            "account_rk",
            "ledger_account",
            "is_rouble",
            "to_date IS NOT NULL AS reported",
            *REPORT_MEASURES,
        )
    )


def build_chart_rollup(
    report: DataFrame, chart: DataFrame, period: Period
) -> DataFrame:
    """Roll up a period's report by group, section, chapter and bank, separately for each side."""
    columns = list(_ROLLUP_LEVELS.values())
    levels = ", ".join(f"'{level}'" for level in _ROLLUP_LEVELS)
    per_level = report.join(
        get_chart_entries(chart, [period]).drop("chapter", "characteristic"),
        REPORT_KEY,
        "left",
    ).selectExpr("*", f"posexplode(array({levels})) AS (depth, level)")
    return summarise(
        per_level,
        [
            "level",
            *(
                f"IF(depth >= {n}, {name}, NULL) AS {name}"
                for n, name in enumerate(columns)
            ),
        ],
        "count(*) AS codes",
        *(
            f"{total_sum(f'{measure}_total')} AS {measure}_total"
            for measure in REPORT_MEASURES
        ),
    )


def _explode_periods(periods: Sequence[Period]) -> str:
    bounds = ", ".join(
        f"struct({date_literal(period.first)} AS from_date, {date_literal(period.last)} AS to_date)"
        for period in dict.fromkeys(periods)
    )
    return f"inline(array({bounds}))"


def _merge_equivalent_days(amounts: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Map turnover between adjacent period boundaries to one date so it aggregates as one group."""
    boundaries = sorted(
        {day for period in periods for day in (period.eve, period.first, period.last)}
    )
    when_clauses = " ".join(
        f"WHEN valid_from > {date_literal(lower)} AND valid_to < {date_literal(upper)}"
        f" THEN {date_literal(lower + ONE_DAY)}"
        for lower, upper in pairwise(boundaries)
        if (upper - lower).days > 2
    )
    return amounts.selectExpr(
        "* EXCEPT (valid_from, valid_to)",
        *(
            f"CASE WHEN balance IS NOT NULL THEN {name} {when_clauses} ELSE {name} END AS {name}"
            for name in ("valid_from", "valid_to")
        ),
    )
