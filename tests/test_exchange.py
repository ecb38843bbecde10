"""Test exports, imports, listings and the database round trip."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from ledgerloom.sources.csv_export import export_csv, read_export
from ledgerloom.sources.filesystem import Location
from ledgerloom.tables import (
    FORM_101,
    QUARANTINE,
)
from tests.small_bank import store_tables
from tests.support import to_multiset, jan

MIN_DECIMAL = Decimal("-999999999999999.99999999")
REPORT_ROWS = [
    (
        jan(1),
        jan(31),
        chapter,
        ledger_account,
        side,
        MIN_DECIMAL,
        0,
        Decimal("0.1"),
        *[None] * 9,
    )
    for chapter, ledger_account, side in [
        ("А", "00123", "П"),
        (None, ' 1;" ', ""),
        (" ", "NULL", "\\"),
    ]
]


@pytest.fixture
def reported(warehouse, tmp_path):
    store_tables(warehouse, tmp_path, {FORM_101: REPORT_ROWS})
    return warehouse


def test_single_file_and_multipart_exports_overwrite_either_layout_at_any_size(
    spark, tmp_path
):
    target = Location(spark, tmp_path / "table.csv")
    cases = [(5, False), (1_000_001, False), (1_000_002, True), (100, True), (3, False)]
    for row_count, multipart in cases:
        df = spark.range(row_count, numPartitions=4)
        export_csv(df, target, in_parts=multipart)
        assert (
            target.is_folder() == multipart
            and len(target.names("part-*")) == 4 * multipart
        )
        totals_df = read_export(target, df.schema).selectExpr("count(*)", "sum(id)")
        assert totals_df.first() == (row_count, sum(range(row_count)))


def write_files(folder, files: dict):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(content)
    return folder


def read_quarantine_entries(warehouse):
    return to_multiset(warehouse.read(QUARANTINE).select("file_path", "rule"))
