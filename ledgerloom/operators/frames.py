"""Helpers for common DataFrame operations."""

import math
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.periods import from_unix_days

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_TASK = 1_000_000


def summarise(rows: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply `groupBy(...).agg(...)`, with keys and aggregates given as SQL expressions."""
    return rows.groupBy(*map(F.expr, group_by)).agg(*map(F.expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_distinct_days(rows: DataFrame, date_expr: str) -> list[date]:
    """Collect distinct dates in order. The result is bounded by the calendar, not the row count."""
    unix_days = rows.selectExpr(f"unix_date({date_expr})").distinct().collect()
    return from_unix_days(unix_day for (unix_day,) in unix_days if unix_day is not None)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame if `row_count` allows, else sort-merge."""
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows.hint("merge")


def should_use_hash_join(spark: SparkSession, lookup_rows: int, row_count: int) -> bool:
    """Return whether to use a shuffled hash join, which avoids sorting the larger side.

    Large sorts spill to disk. A hash table can't spill, so each lookup partition must be small.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lookup_fits = lookup_rows <= min(row_count / 4, num_partitions * MAX_BROADCAST_ROWS)
    return lookup_fits and row_count >= ROWS_PER_TASK


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and lets each task sort or aggregate in memory.

    Spark sizes tasks by compressed bytes, but rows of amounts are several times larger in memory.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def from_records(spark: SparkSession, records: Sequence[dict], ddl: str) -> DataFrame:
    """Create a JVM-backed DataFrame from a few driver-side records, such as counts per table."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
