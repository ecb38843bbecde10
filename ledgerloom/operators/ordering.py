"""Row numbers and running totals over sequences too long for one task.

A window sends all rows of its partition to one task. Here the rows are instead range-partitioned
into slices of about equal size, regardless of group boundaries. Each slice is summed on its own
and then offset by the total of the preceding slices, which takes at most one offset row per slice.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.frames import summarise
from ledgerloom.sources.scratch import Staged

COPIES_PER_ROW = 10_000
ROWS_PER_SLICE = 2_000_000

# Cap the slice count to bound the sample and broadcast sizes. Beyond it, slices grow instead.
_MAX_SLICES = 1 << 14
_SAMPLES_PER_SLICE = 100


class RunningTotal(NamedTuple):
    """A column `name` holding the cumulative sum of `value`, partitioned by `per`.

    `per` must be a prefix of the sort columns. A decimal `type` needs a precision below 38.
    """

    name: str
    value: str
    per: Sequence[str] = ()
    type: str = "bigint"


class _RangeBounds(NamedTuple):
    """Range boundaries: `at` is a constant, sorted array of the `key` values that start new slices.

    Unlike Spark's own range partitioning, this assigns a row to the same slice in every plan.
    """

    key: Column
    at: Column
    slices: int

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID as `_slice`, using binary search over the boundaries."""
        slice_id = F.col("_slice")
        rows = rows.withColumn("_slice", F.lit(0))
        for bit in reversed(range((self.slices - 1).bit_length())):
            in_upper_half = self.key >= F.get(self.at, slice_id + 2**bit - 1)
            rows = rows.withColumn(
                "_slice", slice_id + F.when(in_upper_half, 2**bit).otherwise(0)
            )
        return rows


def partition_by_range(
    rows: DataFrame, order_by: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Repartition into ascending ranges, scaling the partition count with the row count.

    `repartitionByRange` computes whole rows to sample them. Here sampling reads only `order_by`.
    """
    bounds = _compute_range_bounds(rows, order_by, rows.count(), rows_per_slice)
    return bounds.numbered(rows).repartitionById(bounds.slices, "_slice").drop("_slice")


def with_position(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `position`, numbering the rows from 1. The result's partitions are in that order."""
    numbered = with_running_totals(rows, order_by, RunningTotal("position", "1"))
    return numbered.select("position", *rows.columns)


def with_running_totals(
    rows: DataFrame, order_by: Sequence[str], *totals: RunningTotal
) -> DataFrame:
    """Add the running totals. All their windows share one sort, so ties are ordered consistently.

    `rows` is computed once and shuffled once. Each row is salted, so even duplicate rows can be
    split across slices.
    """
    salted = rows.selectExpr("*", "hash(monotonically_increasing_id()) AS _lot")
    staged = Staged(salted, row_count="count(*)")
    bounds = _compute_range_bounds(
        staged.rows, [*order_by, "_lot"], staged.figures["row_count"], ROWS_PER_SLICE
    )
    result = bounds.numbered(staged.rows).repartitionById(bounds.slices, "_slice")
    common_prefix = min((total.per for total in totals), key=len)
    sort_keys = [*common_prefix, "_slice", *order_by[len(common_prefix) :]]
    for total in totals:
        partition_keys = sort_keys[: len(total.per) + 1]
        order_keys = sort_keys[len(total.per) + 1 :]
        window_spec = (
            f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(order_keys)}"
        )
        local_sum = f"sum({total.value}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        result = result.selectExpr(
            "*", f"CAST({local_sum} AS {total.type}) AS {total.name}"
        )
    for total in totals:
        offsets = F.broadcast(_compute_slice_offsets(staged.rows, bounds, total))
        result = result.join(offsets, ["_slice", *total.per], "left").selectExpr(
            f"* EXCEPT (_carried, {total.name})",
            f"{total.name} + coalesce(_carried, 0) AS {total.name}",
        )
    return result.select(*rows.columns, *(total.name for total in totals))


def explode_range(rows: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Repeat each row for the numbers `first` to `last`, spreading long ranges over many tasks."""
    return (
        rows.selectExpr(
            "*", f"explode(sequence({first}, {last}, {COPIES_PER_ROW})) AS _from"
        )
        .repartition(_get_shuffle_partitions(rows), *rows.columns, "_from")
        .selectExpr(
            *rows.columns,
            f"explode(sequence(_from, least(_from + {COPIES_PER_ROW - 1}, {last}))) AS {name}",
        )
    )


def _compute_range_bounds(
    rows: DataFrame, order_by: Sequence[str], row_count: int, rows_per_slice: int
) -> _RangeBounds:
    num_slices = min(
        max(math.ceil(row_count / rows_per_slice), _get_shuffle_partitions(rows)),
        _MAX_SLICES,
    )
    key = F.struct(*order_by)
    return _RangeBounds(
        key, _sample_boundary_keys(rows, key, row_count, num_slices), num_slices
    )


def _sample_boundary_keys(
    rows: DataFrame, key: Column, row_count: int, num_slices: int
) -> Column:
    fraction = min(num_slices * _SAMPLES_PER_SLICE / max(row_count, 1), 1.0)
    sample = rows.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list(key)).alias("keys")
    )
    quantiles = f"transform(sequence(1L, {num_slices}), n -> get(keys, int(n * size(keys) DIV {num_slices})))"
    bounds_json = sample.selectExpr(f"to_json(array_compact({quantiles}))").first()[0]
    # Any sorted boundaries are valid, so it doesn't matter that JSON rounds timestamps.
    return F.sort_array(F.from_json(F.lit(bounds_json), sample.schema["keys"].dataType))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions, defaulting to one per core.

    Without an explicit count, Spark coalesces partitions of repeated rows, which take few bytes.
    """
    spark = rows.sparkSession
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def _compute_slice_offsets(
    rows: DataFrame, bounds: _RangeBounds, total: RunningTotal
) -> DataFrame:
    """Sum earlier slices for the group that each slice continues, in at most one row per slice."""
    if total.per:
        # Only groups that contain a boundary can span slices, so the others needn't be summed.
        leading_column = total.per[0]
        boundary_keys = rows.sparkSession.range(0, 1, 1, 1).select(
            F.explode(bounds.at[leading_column]).alias("_cut")
        )
        rows = rows.join(
            F.broadcast(boundary_keys),
            F.expr(f"{leading_column} <=> _cut"),
            "left_semi",
        )
    sliced = bounds.numbered(rows)
    partition_clause = f"PARTITION BY {', '.join(total.per)}" if total.per else ""
    window_spec = f"{partition_clause} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offset_expr = (
        f"CAST(sum(subtotal) OVER ({window_spec}) AS {total.type}) AS _carried"
    )
    return (
        summarise(sliced, ["_slice", *total.per], f"sum({total.value}) AS subtotal")
        .selectExpr("_slice", *total.per, offset_expr)
        .filter("_carried IS NOT NULL")
    )
