"""Reporting dates and the scratch workspace used by the built-in queries."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.marts.books import Books
from ledgerloom.operators.validation import validate_rows, good_rows, deduplicate_rows
from ledgerloom.periods import ONE_DAY, Period
from ledgerloom.plans.parallel import parallel_map
from ledgerloom.sources.extracts import get_extract_filename, read_fields, write_extract
from ledgerloom.sources.filesystem import Location, ScratchFolder
from ledgerloom.sources.packed_files import (
    EXTRACT_FILES,
    JANUARY_DELIVERY,
    RAW_TABLES,
    PackedDelivery,
    unpack,
)
from ledgerloom.sources.scratch import new_scratch_folder
from ledgerloom.sources.table_folder import TableFolder
from ledgerloom.sources.text_files import PackedText
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import DETAIL_TABLES, Table

JANUARY = Period(date(2018, 1, 1), date(2018, 1, 31))
QUARTER = Period(date(2018, 1, 1), date(2018, 3, 31))
FIRST_WORKING_DAY = date(2018, 1, 9)
JANUARY_RUN_DATE = JANUARY.last + ONE_DAY
MONTHLY_RUN_DATES = [month.last + ONE_DAY for month in QUARTER.whole_months()]

_NUM_BATCHES = 3
_MAX_ROWS_PER_FILE = 2_000_000


def load_books(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> Books:
    """Load the ledger from the tables in `data_dir`."""
    return Books(TableFolder(spark, data_dir), period)


def read_validated_extract(tables: TableFolder, target: Table) -> DataFrame:
    """Read, cast and validate the delivered extract for `target` without unpacking it to files."""
    if target in RAW_TABLES:
        return validate_rows(tables.read(RAW_TABLES[target]), target)
    return validate_rows(
        read_fields(PackedText(_read_packed_extracts(tables, [target])), target), target
    )


def read_loadable_rows(tables: TableFolder, target: Table) -> DataFrame:
    """Return the valid, deduplicated extract rows that would be loaded into `target`."""
    return deduplicate_rows(good_rows(read_validated_extract(tables, target)), target)


class Workspace:
    """A new folder on shared storage for a warehouse and its input files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = TableFolder(spark, data_dir)
        self.folder = new_scratch_folder(spark, "workspace")

    def warehouse(self, seed_tables: tuple[Table, ...] = DETAIL_TABLES) -> Warehouse:
        """Create a warehouse with `seed_tables` attached from `data_dir`; the rest start empty."""
        warehouse = Warehouse(self.spark, self.folder / "warehouse")
        with warehouse.change() as change:
            for table in seed_tables:
                change.attach(table, self.tables.path(table.name))
        return warehouse

    def delivery(
        self,
        targets: tuple[Table, ...] = DETAIL_TABLES,
        source: PackedDelivery = JANUARY_DELIVERY,
    ) -> Location:
        """Write the extracts for `targets` to a new delivery folder and return its location."""
        folder = ScratchFolder(self.folder, "delivery")
        if packed_targets := [
            target for target in targets if target not in source.raw_tables
        ]:
            unpack(
                _read_packed_extracts(self.tables, packed_targets, source.files), folder
            )

        def write_raw_extract(target: Table) -> None:
            write_extract(
                self.tables.read(source.raw_tables[target]),
                folder / get_extract_filename(target),
            )

        parallel_map(
            self.spark,
            write_raw_extract,
            [target for target in targets if target not in packed_targets],
        )
        return folder

    def unpacked(self, packed_table: Table) -> Location:
        """Unpack all files in a packed table into a folder tree and return its root."""
        folder = self.folder / packed_table.name
        unpack(self.tables.read(packed_table), folder)
        return folder

    def arriving_extract(self, target: Table) -> tuple[Location, int]:
        """Write a large extract as part files; return the folder and file count per micro-batch."""
        df = self.tables.read(RAW_TABLES[target])
        folder = self.folder / get_extract_filename(target)
        write_extract(df, folder, _rows_per_file(df))
        return folder, _files_per_batch(folder)

    def replay(self, table: Table) -> DataFrame:
        """Replay a stored table as a stream of several micro-batches."""
        df = self.tables.read(table)
        folder = self.folder / table.name
        df.write.option("maxRecordsPerFile", _rows_per_file(df)).parquet(str(folder))
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", _files_per_batch(folder)
        )
        return reader.schema(table.ddl).parquet(str(folder))


def _read_packed_extracts(
    tables: TableFolder, targets: list[Table], packed_table: Table = EXTRACT_FILES
) -> DataFrame:
    files = tables.read(packed_table)
    return files.filter(
        files.file_path.isin([get_extract_filename(target) for target in targets])
    )


def _rows_per_file(df: DataFrame) -> int:
    return min(df.count() // (2 * _NUM_BATCHES) + 1, _MAX_ROWS_PER_FILE)


def _files_per_batch(folder: Location) -> int:
    return math.ceil(len(folder.names("part-*")) / _NUM_BATCHES)
