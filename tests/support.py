"""Test helpers for building small tables and comparing results regardless of row order."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.tables import Table

_ARROW_TYPES = {
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(23,8)": pa.decimal128(23, 8),
    "decimal(14,8)": pa.decimal128(14, 8),
}

# Disable partition coalescing and auto-broadcast joins so small inputs are planned like large ones.
LARGE_DATA_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def jan(day: int) -> date:
    return date(2018, 1, day)


def make_arrow_table(schema: Table | str, rows) -> pa.Table:
    """Build a table from tuples. Decimals may be numbers or strings; short rows are null-padded."""
    ddl = schema if isinstance(schema, str) else schema.ddl.replace("`", "")
    columns = {}
    for index, (name, dtype) in enumerate(
        column.split(" ") for column in ddl.split(", ")
    ):
        values = [row[index] if index < len(row) else None for row in rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def make_df(spark, schema: Table | str, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_parquet(folder: Path, table: Table, rows, name: str | None = None) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{name or uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table, rows), path)
    return path


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or iterable of rows to a multiset of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(map(tuple, rows))


def max_partition_size(df) -> int:
    sizes_df = df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    return max(size for _, size in sizes_df.collect())


def run_sql(folder: Path, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in folder.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


@contextmanager
def override_spark_conf(spark, overrides: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
