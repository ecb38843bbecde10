"""Tests for versioned-row operators against a day-by-day reference model of random histories."""

import random
from datetime import date, timedelta
from itertools import combinations, groupby

import pytest

from ledgerloom.operators import versions
from ledgerloom.periods import Period, get_month_starts
from tests.support import to_multiset, make_df, jan

SCHEMA = "data_actual_date date, data_actual_end_date date, entity bigint, state string"
DAYS = Period(jan(1), date(2018, 8, 31)).days()


@pytest.fixture(scope="module")
def history() -> list[tuple]:
    rng, rows = random.Random(5), []
    for entity in range(60):
        for start in rng.sample(DAYS[:100], rng.choice([1, 2, 5, 12, 40])):
            length = rng.choice([None, -2, 0, 1, 3, 10, 30, 120])
            end = None if length is None else start + timedelta(length)
            rows.append((start, end, entity, rng.choice("ab")))
    nested_rows = [
        (DAYS[depth], DAYS[-1 - depth], 99, str(depth)) for depth in range(110)
    ]
    return rows + nested_rows


@pytest.fixture(scope="module")
def states(history) -> dict:
    """Map each (entity, day) to its effective state, omitting days that no version covers."""
    return {
        (entity, day): state
        for start, end, entity, state in sorted(history, key=lambda row: row[0])
        for day in DAYS
        if end and start <= day <= end
    }


def compute_state_intervals(states: dict) -> list[tuple]:
    intervals = []
    for entity in {entity for entity, _ in states}:
        for state, group in groupby(
            DAYS, lambda day, entity=entity: states.get((entity, day))
        ):
            days = list(group)
            intervals.append((days[0], days[-1], entity, state))
    return intervals


def test_effective_spans_resolve_each_day_to_latest_starting_version(
    spark, history, states
):
    spans_df = versions.build_effective_spans(
        make_df(spark, SCHEMA, history), "entity", get_month_starts(DAYS)
    )
    expected = to_multiset(
        (day, entity, state) for (entity, day), state in states.items()
    )
    assert to_multiset(versions.explode_days(spans_df)) == expected

    probe_rows = [(day, entity) for day in DAYS for entity in range(100)]
    probe_df = make_df(spark, "on_date date, entity bigint", probe_rows)
    assert (
        to_multiset(versions.point_in_time_join(probe_df, spans_df, "entity"))
        == expected
    )


def test_compaction_preserves_daily_state_and_is_idempotent(spark, history, states):
    expected = to_multiset(
        interval
        for interval in compute_state_intervals(states)
        if interval[3] is not None
    )
    compacted_df = versions.compact_versions(make_df(spark, SCHEMA, history), "entity")
    assert to_multiset(compacted_df) == expected
    assert to_multiset(versions.compact_versions(compacted_df, "entity")) == expected


def test_find_gaps_returns_uncovered_intervals_between_versions(spark, history, states):
    assert to_multiset(
        versions.find_gaps(make_df(spark, SCHEMA, history), "entity")
    ) == to_multiset(
        (entity, start, end, (end - start).days + 1)
        for start, end, entity, state in compute_state_intervals(states)
        if state is None and start != DAYS[0] and end != DAYS[-1]
    )


def test_find_overlaps_matches_brute_force_comparison(spark, history):
    valid_versions = sorted(row for row in history if row[1] and row[0] <= row[1])
    assert to_multiset(
        versions.find_overlaps(make_df(spark, SCHEMA, history), ["entity"])
    ) == to_multiset(
        (a[2], a[0], b[0], min(a[1], b[1]), (min(a[1], b[1]) - b[0]).days + 1)
        for a, b in combinations(valid_versions, 2)
        if a[2] == b[2] and b[0] <= a[1]
    )


def test_covering_version_must_span_entire_period(spark):
    rows = [
        (jan(1), jan(31), 1, "exact"),
        (jan(1), jan(15), 2, "first half"),
        (jan(16), jan(31), 2, "second half"),
        (jan(1), None, 3, "no end"),
    ]
    covering_df = versions.get_covering_versions(
        make_df(spark, SCHEMA, rows), "entity", Period(jan(1), jan(31))
    )
    assert to_multiset(covering_df) == to_multiset(rows[:1])
