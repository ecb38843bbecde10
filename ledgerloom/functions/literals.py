"""Helpers for building SQL literals and date predicates from Python values."""

from collections.abc import Iterable
from datetime import date
from itertools import groupby


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def date_array(days: Iterable[date]) -> str:
    return f"CAST(array({', '.join(map(date_literal, days))}) AS array<date>)"


def string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def string_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(string_literal, values))})"


def is_in_days(day: str, days: Iterable[date]) -> str:
    """Build a predicate for whether the expression `day` is in `days`, which may be empty."""
    days = sorted(set(days))
    if len(group_consecutive_days(days)) > 1:
        return f"{day} IN ({', '.join(map(date_literal, days))})"
    return range_contains_any_day(day, day, days)


def range_contains_any_day(start_expr: str, end_expr: str, days: Iterable[date]) -> str:
    """Build a predicate for whether the inclusive date range contains any of `days`."""
    predicates = [
        f"{start_expr} <= {date_literal(group[-1])} AND {end_expr} >= {date_literal(group[0])}"
        for group in group_consecutive_days(days)
    ]
    return f"({' OR '.join(predicates) or 'false'})"


def group_consecutive_days(days: Iterable[date]) -> list[list[date]]:
    """Deduplicate and sort `days`, then split them into groups of consecutive dates."""
    groups = groupby(
        enumerate(sorted(set(days))), lambda pair: pair[1].toordinal() - pair[0]
    )
    return [[day for _, day in group] for _, group in groups]
