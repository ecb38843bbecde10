"""A read-only folder with one Parquet file or folder per table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.literals import is_in_days
from ledgerloom.tables import Table


class TableFolder:
    """Tables stored as `<location>/<name>.parquet`, with the same read interface as `Warehouse`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given `days`."""
        df = self.spark.read.schema(table.ddl).parquet(self.path(table.name))
        return df if days is None else df.filter(is_in_days(table.day_column, days))
