"""Operators for versioned (SCD Type 2) rows with inclusive start and end dates.

An entity's versions may overlap, nest or leave gaps; the latest start date takes precedence.
`build_effective_spans` resolves the effective version for each day once, so `point_in_time_join`
matches at most one span per dated row. No operator here compares all of an entity's versions
pairwise.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.literals import date_array, date_literal
from ledgerloom.operators.frames import summarise, union_all
from ledgerloom.operators.merge import latest_per_key
from ledgerloom.operators.ordering import explode_range
from ledgerloom.periods import Period

START = "data_actual_date"
END = "data_actual_end_date"

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _get_attribute_columns(versions: DataFrame, key: str) -> list[str]:
    return [column for column in versions.columns if column not in (key, START, END)]


def _filter_valid_intervals(versions: DataFrame) -> DataFrame:
    return versions.filter(f"{START} <= {END}")


def get_covering_versions(versions: DataFrame, key: str, period: Period) -> DataFrame:
    """Return each entity's latest-starting version among those that cover the entire period."""
    covers_period = f"{START} <= {date_literal(period.first)} AND {END} >= {date_literal(period.last)}"
    return latest_per_key(versions.filter(covers_period), [key], [START])


def build_effective_spans(
    versions: DataFrame, key: str, months: Sequence[date]
) -> DataFrame:
    """Return the date ranges (`valid_from` to `valid_to`) in which each version is effective.

    Spans cover only the given months, never overlap, and never cross a month boundary. A version's
    days within a month are encoded as a bitmask, so a single cumulative bitwise OR is enough to
    exclude the days covered by later-starting versions.
    """
    attributes = _get_attribute_columns(versions, key)
    first_day = f"day(greatest({START}, month))"
    last_day = f"day(least({END}, last_day(month)))"
    later_versions_window = (
        f"PARTITION BY {key}, month ORDER BY {START} DESC {_PRECEDING_ROWS_FRAME}"
    )
    first_start_bit = "bit_count((starts & -starts) - 1)"
    last_start_bit = "int(log2(starts + 0.5D))"
    return (
        _filter_valid_intervals(versions)
        .selectExpr("*", f"explode({date_array(months)}) AS month")
        .filter(f"{START} <= last_day(month) AND {END} >= month")
        .selectExpr("*", f"(2L << {last_day}) - (1L << {first_day}) AS held")
        .selectExpr(
            "*",
            f"held & ~coalesce(bit_or(held) OVER ({later_versions_window}), 0) AS won",
        )
        .selectExpr("*", "nullif(won & ~(won << 1), 0) AS starts")
        .selectExpr(
            "*", f"explode(sequence({first_start_bit}, {last_start_bit})) AS day"
        )
        .filter("bit_get(starts, day) = 1")
        .selectExpr(
            "*", "bit_count((won >> day) & ~((won >> day) + 1)) AS days_in_a_row"
        )
        .selectExpr(
            key,
            "date_add(month, day - 1) AS valid_from",
            "date_add(month, day + days_in_a_row - 2) AS valid_to",
            *attributes,
        )
    )


def point_in_time_join(
    df: DataFrame,
    spans: DataFrame,
    key: str,
    day: str = "on_date",
    keep_unmatched: bool = False,
    month: str | None = None,
) -> DataFrame:
    """Join each row to the span that is effective for its `key` on its `day`.

    The month is part of the join key, so each row is compared with at most 31 spans regardless of
    history length. Neither side is pre-partitioned by that key; when the spans are too large to
    broadcast, both sides use plain shuffles and adaptive query execution splits skewed partitions.
    Rows already partitioned by `key` and a `month` column (the month's first day) aren't reshuffled.
    """
    spans = spans.withColumnRenamed(key, "span_key")
    month = month or f"trunc({day}, 'month')"
    same_month = f"{month} = trunc(valid_from, 'month')"
    join_condition = (
        f"{key} = span_key AND {same_month} AND {day} BETWEEN valid_from AND valid_to"
    )
    # Spark underestimates the size of exploded or aggregated input. A left join never broadcasts `df`.
    joined = df.join(spans, F.expr(join_condition), "left")
    result = joined if keep_unmatched else joined.filter(f"{key} <=> span_key")
    return result.drop("span_key", "valid_from", "valid_to")


def clip_spans(spans: DataFrame, period: Period) -> DataFrame:
    """Clip spans to the period, dropping those entirely outside it."""
    period_start = date_literal(period.first)
    period_end = date_literal(period.last)
    return spans.filter(
        f"valid_from <= {period_end} AND valid_to >= {period_start}"
    ).selectExpr(
        "* EXCEPT (valid_from, valid_to)",
        f"greatest(valid_from, {period_start}) AS valid_from",
        f"least(valid_to, {period_end}) AS valid_to",
    )


def explode_days(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per day, with the date in `on_date`."""
    return spans.selectExpr(
        "*", "explode(sequence(0, datediff(valid_to, valid_from))) AS days_in"
    ).selectExpr(
        "date_add(valid_from, days_in) AS on_date",
        "* EXCEPT (valid_from, valid_to, days_in)",
    )


def with_unbroken_since(spans: DataFrame, key: str) -> DataFrame:
    """Add `unbroken_since`, the start date of the contiguous run of spans containing each span."""
    window = f"PARTITION BY {key} ORDER BY valid_from"
    return spans.selectExpr(
        "*", f"date_add(lag(valid_to) OVER ({window}), 1) <=> valid_from AS adjoins"
    ).selectExpr(
        "* EXCEPT (adjoins)",
        f"max(IF(adjoins, NULL, valid_from)) OVER ({window}) AS unbroken_since",
    )


def find_gaps(versions: DataFrame, key: str) -> DataFrame:
    """Return the uncovered date ranges (`gap_start` to `gap_end`) between an entity's versions."""
    earlier_versions_window = (
        f"PARTITION BY {key} ORDER BY {START} {_PRECEDING_ROWS_FRAME}"
    )
    return (
        _filter_valid_intervals(versions)
        .selectExpr(
            key,
            f"date_add(max({END}) OVER ({earlier_versions_window}), 1) AS gap_start",
            f"date_sub({START}, 1) AS gap_end",
        )
        .filter("gap_start <= gap_end")
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS gap_days")
    )


def find_overlaps(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the pairs of an entity's versions that overlap by at least one day.

    When versions are numbered by start date, those starting within a given version have consecutive
    numbers. A single sweep-line pass finds that range, so only overlapping pairs are generated.
    """
    sweep_window = f"PARTITION BY {', '.join(keys)} ORDER BY day, is_end"
    boundaries = (
        _filter_valid_intervals(versions)
        .selectExpr(
            *keys, START, END, f"posexplode(array({START}, {END})) AS (is_end, day)"
        )
        .selectExpr("*", f"sum(1 - is_end) OVER ({sweep_window}) AS started")
    )
    numbered = summarise(
        boundaries,
        [*keys, START, END],
        "min(started) AS number",
        "max(started) AS reach",
    )
    overlapping = numbered.filter("reach > number").withColumnsRenamed(
        {START: "earlier_start", END: "earlier_end"}
    )
    earlier_versions = explode_range(overlapping, "number + 1", "reach", "later_number")
    later_versions = numbered.selectExpr(
        *keys,
        f"{START} AS later_start",
        f"{END} AS later_end",
        "number AS later_number",
    )
    return (
        earlier_versions.join(later_versions, [*keys, "later_number"], "left")
        .selectExpr(
            *keys,
            "earlier_start",
            "later_start",
            "least(earlier_end, later_end) AS end",
        )
        .selectExpr(
            "* EXCEPT (end)",
            "end AS overlap_end",
            "datediff(end, later_start) + 1 AS overlap_days",
        )
    )


def compact_versions(versions: DataFrame, key: str) -> DataFrame:
    """Resolve overlaps and return one row per maximal date range with unchanged attributes.

    An entity's version boundaries divide its timeline into numbered slots. Adjacent slots are then
    merged if their effective versions have the same attributes.
    """
    attributes = _get_attribute_columns(versions, key)
    version_expr = (
        f"struct({START}, struct({', '.join(attributes)}) AS state) AS version"
    )
    window = f"PARTITION BY {key} ORDER BY day"
    boundaries = (
        _filter_valid_intervals(versions)
        .selectExpr(
            key, version_expr, f"explode(array({START}, date_add({END}, 1))) AS day"
        )
        .selectExpr("*", f"dense_rank() OVER ({window}) - 1 AS slot")
    )
    slots = union_all(
        [boundaries.select(key, "slot", "day"), _find_slot_candidates(boundaries, key)]
    )
    return (
        summarise(
            slots, [key, "slot"], "max(day) AS day", "max(version).state AS state"
        )
        .selectExpr("*", f"lag(state) OVER ({window}) AS state_before")
        .filter("state IS DISTINCT FROM state_before")
        .selectExpr("*", f"date_sub(lead(day) OVER ({window}), 1) AS {END}")
        .filter("state IS NOT NULL")
        .selectExpr(f"day AS {START}", END, key, "state.*")
    )


def _find_slot_candidates(boundaries: DataFrame, key: str) -> DataFrame:
    """Return a few candidate versions covering each slot, always including the effective one.

    Exploding every version into all of its slots would be quadratic for deeply nested histories.
    Instead, as in a segment tree, each version maps to its outermost aligned blocks of 1, 2, 4...
    slots, and only the latest version per block is exploded into that block's slots.
    """
    outermost_blocks = "array((first + size - 1) DIV size, stop DIV size - 1)"
    version_blocks = (
        summarise(
            boundaries, [key, "version"], "min(slot) AS first", "max(slot) AS stop"
        )
        .selectExpr("*", "explode(sequence(0, length(bin(stop - first)) - 1)) AS level")
        .selectExpr("*", "shiftleft(1, level) AS size")
        .selectExpr("*", f"explode({outermost_blocks}) AS block")
        .filter("block * size >= first AND (block + 1) * size <= stop")
    )
    return summarise(
        version_blocks, [key, "size", "block"], "max(version) AS version"
    ).selectExpr(
        key,
        "version",
        "explode(sequence(block * size, (block + 1) * size - 1)) AS slot",
    )
