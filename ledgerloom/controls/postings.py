"""Data quality checks for dropped, duplicate, unbalanced and reversed postings, and rate gaps."""

from pyspark.sql import DataFrame

from ledgerloom.functions.money import to_money, money_sum, total_sum
from ledgerloom.marts.turnover import posting_legs
from ledgerloom.operators.frames import summarise, union_all
from ledgerloom.operators.ordering import explode_range
from ledgerloom.operators.versions import START, point_in_time_join
from ledgerloom.sources.scratch import Staged
from ledgerloom.tables import POSTINGS

# A reversal matches its original on both accounts and both absolute amounts.
_REVERSAL_MATCH_KEY = [
    "credit_account_rk",
    "debet_account_rk",
    "credit_size",
    "debet_size",
]


def find_dropped_legs(
    postings: DataFrame, accounts: DataFrame, spans: DataFrame
) -> DataFrame:
    """Aggregate the legs excluded from turnover by day, account and side, with the reason."""
    daily_legs = summarise(
        posting_legs(postings),
        ["oper_date", "account_rk", "side"],
        "count(*) AS legs",
        f"{money_sum('amount')} AS amount",
    )
    known_accounts = accounts.selectExpr("account_rk", "true AS is_known").distinct()
    return (
        point_in_time_join(
            daily_legs, spans, "account_rk", "oper_date", keep_unmatched=True
        )
        .filter("ledger_account IS NULL")
        .join(known_accounts, "account_rk", "left")
        .selectExpr(
            "oper_date",
            "account_rk",
            "side",
            "IF(is_known, 'not_valid', 'unknown_account') AS reason",
            "legs",
            "amount",
        )
    )


def compute_default_rate_exposure(turnover: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate foreign-currency turnover converted at the default rate of 1.

    Results are per day and currency, and include the last known rate.
    """
    exposure = summarise(
        turnover.filter("NOT is_rouble AND rate_gap IS NOT NULL"),
        ["on_date", "currency_rk", "rate_gap AS reason"],
        "count(*) AS accounts",
        f"{total_sum('debet_amount')} AS debet_amount",
        f"{total_sum('credit_amount')} AS credit_amount",
    )
    quotes = rates.selectExpr(f"{START} AS on_date", "currency_rk", "reduced_cource")
    # Rate quotes have a null reason, so they sort before the same day's exposure rows.
    window = "PARTITION BY currency_rk ORDER BY on_date, reason NULLS FIRST"
    return (
        union_all([exposure, quotes])
        .selectExpr(
            *exposure.columns,
            f"last(reduced_cource, true) OVER ({window}) last_known_rate",
        )
        .filter("reason IS NOT NULL")
    )


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Return duplicated postings with the excess amounts that the duplicates contribute."""
    extra_copies = "CAST(copies - 1 AS decimal(14,0))"
    return (
        summarise(postings, POSTINGS.columns, "count(*) AS copies")
        .filter("copies > 1")
        .selectExpr(
            "*",
            f"{to_money(f'credit_amount * {extra_copies}')} AS excess_credit",
            f"{to_money(f'debet_amount * {extra_copies}')} AS excess_debet",
        )
    )


def check_double_entry(valued_postings: DataFrame, tolerance_rub: int = 1) -> DataFrame:
    """Check that each posting's debit and credit legs balance in roubles, aggregated by day."""
    is_checkable = "difference IS NOT NULL"
    return summarise(
        valued_postings.selectExpr("*", "abs(debet_rub - credit_rub) AS difference"),
        ["oper_date"],
        "count(*) AS postings",
        "count(*) - count(difference) AS unchecked",
        f"count_if(difference > {tolerance_rub}) AS unbalanced",
        f"{total_sum('debet_rub', is_checkable)} AS debet_rub",
        f"{total_sum('credit_rub', is_checkable)} AS credit_rub",
        f"{to_money('max(difference)')} AS largest_difference_rub",
    )


def match_reversals(postings: DataFrame) -> DataFrame:
    """Match each reversal to the earliest unmatched original on or before its date, if any (FIFO).

    Matching uses ranges rather than individual rows. Originals are numbered in date order within
    each match key, and each day's reversals consume a range of those sequence numbers, so a key
    needs only one row per day regardless of how many postings it has.
    """
    running_counts = _compute_running_match_counts(postings)
    partition_by = f"PARTITION BY {', '.join(_REVERSAL_MATCH_KEY)}"
    # Each day emits the last sequence number it assigned and the last it matched as boundaries.
    # All numbers between two adjacent boundaries share an original date and a reversal date.
    boundaries = running_counts.selectExpr(
        *_REVERSAL_MATCH_KEY,
        "stack(2,"
        " IF(originals > 0, issued, NULL), oper_date, NULL,"
        " IF(taken > taken_before, taken, NULL), NULL, struct(oper_date, taken_before)"
        ") AS (number, issuer, taker)",
    ).filter("number IS NOT NULL")
    matched = boundaries.selectExpr(
        *_REVERSAL_MATCH_KEY,
        "number",
        f"lead(number, 1, 0) OVER ({partition_by} ORDER BY number DESC) AS mark_below",
        f"min(issuer) OVER ({partition_by} ORDER BY number DESC) AS original_date",
        f"min(taker) OVER ({partition_by} ORDER BY number DESC) AS taker",
    ).selectExpr(
        *_REVERSAL_MATCH_KEY,
        "taker.oper_date",
        "original_date",
        "mark_below - taker.taken_before + 1 AS first_copy",
        "number - taker.taken_before AS last_copy",
    )
    unmatched = running_counts.selectExpr(
        *_REVERSAL_MATCH_KEY,
        "oper_date",
        "taken - taken_before + 1 AS first_copy",
        "reversals AS last_copy",
    )
    ranges = union_all([matched, unmatched]).filter("first_copy <= last_copy")
    return explode_range(ranges, "first_copy", "last_copy", "copy_no").selectExpr(
        "oper_date",
        "credit_account_rk",
        "debet_account_rk",
        "-credit_size AS credit_amount",
        "-debet_size AS debet_amount",
        "copy_no",
        "original_date",
        "datediff(oper_date, original_date) AS days_later",
    )


def _compute_running_match_counts(postings: DataFrame) -> DataFrame:
    """Compute daily running counts of originals posted (`issued`) and matched (`taken`).

    Counts are per match key. Only keys with at least one reversal are included.
    """
    candidates = postings.filter(
        "sign(credit_amount) * sign(debet_amount) > 0"
    ).selectExpr(
        "*", "abs(credit_amount) AS credit_size", "abs(debet_amount) AS debet_size"
    )
    reversal_keys = Staged(
        candidates.filter("debet_amount < 0").select(*_REVERSAL_MATCH_KEY).distinct()
    ).rows
    daily_counts = summarise(
        candidates.join(reversal_keys, _REVERSAL_MATCH_KEY, "left_semi"),
        [*_REVERSAL_MATCH_KEY, "oper_date"],
        "count_if(debet_amount > 0) AS originals",
        "count_if(debet_amount < 0) AS reversals",
    )
    window = f"PARTITION BY {', '.join(_REVERSAL_MATCH_KEY)} ORDER BY oper_date"
    # The number of unmatched reversals equals the running maximum shortfall of originals.
    return (
        daily_counts.selectExpr(
            "*",
            f"sum(originals) OVER ({window}) AS issued",
            f"sum(reversals) OVER ({window}) AS asked",
        )
        .selectExpr(
            "*", f"asked - greatest(max(asked - issued) OVER ({window}), 0) AS taken"
        )
        .selectExpr("*", f"lag(taken, 1, 0) OVER ({window}) AS taken_before")
    )
