"""Exact decimal arithmetic for monetary amounts.

Spark silently reduces the scale when a result's precision would exceed 38 digits. These helpers
keep operand precision low enough to prevent that.
"""

MONEY_TYPE = "decimal(23,8)"
TOTAL_TYPE = "decimal(38,8)"
RATE_TYPE = "decimal(14,8)"


def to_money(value: str) -> str:
    """Cast `value` to `MONEY_TYPE`, rounding half away from zero to eight decimal places."""
    return f"CAST({value} AS {MONEY_TYPE})"


def money_sum(value: str, where: str | None = None, data_type: str = MONEY_TYPE) -> str:
    """Sum `value`, optionally only over rows matching `where`. An empty sum is 0."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"CAST(coalesce(sum({value}){filter_clause}, 0) AS {data_type})"


def total_sum(value: str, where: str | None = None) -> str:
    """Like `money_sum`, but with enough precision for control totals over entire tables."""
    return money_sum(value, where, TOTAL_TYPE)


def rate_or_default(rate: str) -> str:
    """Default a missing rate to 1, which is also how rouble amounts are converted."""
    return f"coalesce({rate}, CAST(1 AS {RATE_TYPE}))"


def to_roubles(amount: str, rate: str = "rate") -> str:
    """Convert `amount` to roubles at `rate`, rounding the exact product once to eight places."""
    return to_money(f"{to_money(amount)} * {rate}")
