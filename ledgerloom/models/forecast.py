"""A forecast of each ledger code's daily debit turnover.

Each code has one baseline level for working days and one for days off. Seasonal factors per day
type, such as Fridays or month ends, are bank-wide, as one code's history is too short to fit them.
Levels and factors are medians: a few huge postings would skew a mean far above a typical day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.literals import date_literal, string_literal
from ledgerloom.functions.money import to_money, money_sum
from ledgerloom.operators.frames import summarise
from ledgerloom.operators.versions import explode_days
from ledgerloom.periods import Period
from ledgerloom.sources.scratch import Staged

# Russia's fixed public holidays, as month-day.
PUBLIC_HOLIDAYS = tuple(
    "01-01 01-02 01-03 01-04 01-05 01-06 01-07 01-08 02-23 03-08 05-01 05-09 06-12 11-04".split()
)

_DAY_TYPE_COLUMNS = ["day_off", "day_kind"]


def forecast_turnover(
    turnover: DataFrame,
    training: Period,
    horizon: Period,
    holidays: Sequence[str] = PUBLIC_HOLIDAYS,
) -> DataFrame:
    """Return daily `forecast_rub` and `actual_rub` in `horizon` for codes active in `training`."""
    key_columns = ["ledger_account", "on_date"]
    observed = Staged(
        summarise(turnover, key_columns, f"{money_sum('debet_amount_rub')} AS amount")
    ).rows
    codes = (
        observed.filter(training.holds("on_date")).select("ledger_account").distinct()
    )

    def build_daily_series(period: Period) -> DataFrame:
        bounds = (
            f"{date_literal(period.first)} AS valid_from",
            f"{date_literal(period.last)} AS valid_to",
        )
        days = _with_day_type(explode_days(codes.selectExpr("*", *bounds)), holidays)
        return days.join(observed, key_columns, "left").selectExpr(
            "* EXCEPT (amount)", f"{to_money('coalesce(amount, 0)')} AS actual_rub"
        )

    history = build_daily_series(training)
    factors = _compute_seasonal_factors(history)
    levels = summarise(
        history.join(factors, _DAY_TYPE_COLUMNS, "left"),
        ["ledger_account", "day_off"],
        "median(double(actual_rub) / coalesce(factor, 1)) AS level",
    )
    return (
        build_daily_series(horizon)
        .join(levels, ["ledger_account", "day_off"], "left")
        .join(factors, _DAY_TYPE_COLUMNS, "left")
        .selectExpr(
            *key_columns,
            "greatest(level * coalesce(factor, 1), 0D) AS forecast_rub",
            "actual_rub",
        )
    )


def _with_day_type(days: DataFrame, holidays: Sequence[str]) -> DataFrame:
    holiday_array = (
        f"CAST(array({', '.join(map(string_literal, holidays))}) AS array<string>)"
    )
    is_holiday = f"array_contains({holiday_array}, right(string(on_date), 5))"
    return days.selectExpr(
        "*", f"weekday(on_date) >= 5 OR {is_holiday} AS day_off"
    ).selectExpr(
        "*",
        "CASE WHEN day_off THEN 'off' WHEN on_date = last_day(on_date) THEN 'month end'"
        " WHEN weekday(on_date) = 4 THEN 'friday' ELSE 'other' END AS day_kind",
    )


def _compute_seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute each day type's bank-wide turnover relative to the median working day or day off."""
    daily_totals = summarise(
        history, ["on_date", *_DAY_TYPE_COLUMNS], "double(sum(actual_rub)) AS total"
    )
    ratios = daily_totals.selectExpr(
        "*", "try_divide(total, median(total) OVER (PARTITION BY day_off)) AS ratio"
    )
    return summarise(ratios, _DAY_TYPE_COLUMNS, "median(ratio) AS factor").filter(
        "factor > 0"
    )
