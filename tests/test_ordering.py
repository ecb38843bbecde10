"""Tests for row numbering and running totals on data skewed by a hot key or duplicate rows."""

import random
from itertools import accumulate, groupby

import pytest

from ledgerloom.operators.ordering import (
    COPIES_PER_ROW,
    RunningTotal,
    explode_range,
    partition_by_range,
    with_position,
    with_running_totals,
)
from tests.support import to_multiset, make_df, max_partition_size

SCHEMA = "key bigint, part bigint, amount bigint"
SORT_COLUMNS = ["key", "part", "amount"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    uniform_rows = [
        (rng.randrange(40), rng.randrange(3), rng.randrange(-9, 9)) for _ in range(1000)
    ]
    hot_key_rows = [(7, rng.randrange(3), rng.randrange(10**6)) for _ in range(1000)]
    return rng.sample(uniform_rows + hot_key_rows + [(20, 1, 5)] * 1000, 3000)


def test_positions_match_sort_order(spark, rows):
    numbered_df = with_position(
        make_df(spark, SCHEMA, rows).repartition(16), SORT_COLUMNS
    )
    assert numbered_df.collect() == [(n, *row) for n, row in enumerate(sorted(rows), 1)]
    assert max_partition_size(numbered_df) < 600


def test_range_partitions_are_ordered_and_scale_with_row_count(spark):
    keys = [None, *range(0, 4000**2, 4000)]
    partitioned_df = partition_by_range(
        make_df(spark, "key bigint", [(key,) for key in keys[::-1]]), ["key"], 100
    )
    assert [
        row.key for row in partitioned_df.sortWithinPartitions("key").collect()
    ] == keys
    assert max_partition_size(partitioned_df) < 150


def test_running_totals_span_partitions_and_reset_per_group(spark, rows):
    totals_df = with_running_totals(
        make_df(spark, SCHEMA, rows).repartition(16),
        SORT_COLUMNS,
        RunningTotal("overall", "amount"),
        RunningTotal("entry", "1", ["key"]),
        RunningTotal("in_part", "amount", ["key", "part"]),
    )

    def cumsum(key_length: int, value_fn) -> list[int]:
        groups = groupby(sorted(rows), lambda row: row[:key_length])
        return [
            total for _, group in groups for total in accumulate(map(value_fn, group))
        ]

    sums = (
        cumsum(0, lambda row: row[2]),
        cumsum(1, lambda row: 1),
        cumsum(2, lambda row: row[2]),
    )
    assert to_multiset(totals_df) == to_multiset(
        (*row, *totals) for row, *totals in zip(sorted(rows), *sums, strict=True)
    )
    assert max_partition_size(totals_df) < 600


def test_explode_range_emits_all_values_across_partitions(spark):
    last = 12 * COPIES_PER_ROW + 3
    ranges_df = make_df(spark, "first bigint, last bigint", [(2, last), (5, 5)])
    exploded_df = explode_range(ranges_df, "first", "last", "number")
    assert to_multiset(exploded_df.select("number")) == to_multiset(
        (n,) for n in [*range(2, last + 1), 5]
    )
    assert max_partition_size(exploded_df) < last / 2
