"""Extracts: semicolon-delimited files with a header, parsed against a table's declared schema.

A delivery is a folder with one `<table>.csv` per table. A large extract may be a folder of that
name containing part files; their `line_no` column, if present, defines row order across the parts.
"""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from ledgerloom.functions.literals import string_array
from ledgerloom.functions.text import LEGACY_ENCODING, split_fields
from ledgerloom.operators.frames import from_records, summarise
from ledgerloom.operators.validation import validate_rows, good_rows, violations
from ledgerloom.periods import from_unix_days
from ledgerloom.sources.filesystem import Location
from ledgerloom.sources.scratch import Staged
from ledgerloom.sources.text_files import FolderText, TextFiles, scan_lines
from ledgerloom.tables import Table

CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_HEADER_NAMES = split_fields("lower(header)")


class Completeness(NamedTuple):
    """An extract's `status`: 'absent', 'no_header', 'missing_column' or 'complete'."""

    status: str
    missing_columns: tuple[str, ...] = ()


def get_extract_filename(table: Table) -> str:
    """Return the filename of the table's extract in a delivery folder."""
    return f"{table.name}.csv"


def check_completeness(
    location: Location, table: Table, legacy_encoding: str = LEGACY_ENCODING
) -> Completeness:
    """Check that an extract exists and each part file's header contains all expected columns."""
    if not location.exists():
        return Completeness("absent")
    headers = FolderText(
        scan_lines(location), location.parent, legacy_encoding
    ).headers()
    columns = table.delivered_columns
    header_count, *presence_flags = summarise(
        headers.selectExpr(f"{_HEADER_NAMES} AS names"),
        [],
        "count(*)",
        *(f"bool_and(array_contains(names, '{column}'))" for column in columns),
    ).first()
    if not header_count:
        return Completeness("no_header")
    missing = tuple(
        column
        for column, is_present in zip(columns, presence_flags, strict=True)
        if not is_present
    )
    return Completeness("missing_column" if missing else "complete", missing)


def header_error_sql(table: Table) -> str:
    """Build SQL that returns the `header` error code, or null if valid. Columns may be missing."""
    columns = string_array(column.lower() for column in table.delivered_columns)
    return (
        f"CASE WHEN size(array_except({_HEADER_NAMES}, {columns})) > 0 THEN 'unknown_column'"
        f" WHEN array_distinct({_HEADER_NAMES}) != {_HEADER_NAMES} THEN 'repeated_column' END"
    )


def read_fields(
    files: TextFiles,
    table: Table,
    numbered_parts: bool = False,
    verbatim_text: bool = False,
    strict_header: bool = False,
) -> DataFrame:
    """Split data lines into string fields, mapped to the table's columns by each file's header.

    `broken_line` holds the raw line if its field count differs from the header's. With
    `verbatim_text`, an empty field is null, distinct from a quoted empty string. With
    `strict_header`, files for which `header_error_sql` reports an error are skipped.
    """
    columns = [*table.delivered_columns, "line_no"]
    column_names_sql = string_array(column.lower() for column in columns)
    indices_sql = f"transform({column_names_sql}, wanted -> int(array_position({_HEADER_NAMES}, wanted)) - 1)"
    *field_exprs, line_no_expr = (
        f"get(cells, places[{index}])" for index in range(len(columns))
    )
    lineage_exprs = ["file_path", "line_no"]
    if numbered_parts:
        lineage_exprs = [
            "IF(stated IS NULL, file_path, extract_path) AS file_path",
            "coalesce(stated, line_no) AS line_no",
        ]
    lines = files.lines(
        f"size({_HEADER_NAMES}) AS width",
        f"{header_error_sql(table) if strict_header else 'NULL'} IS NULL AS is_accepted",
        f"{indices_sql} AS places",
        "regexp_replace(file_path, '/[^/]*$', '') AS extract_path",
    )
    return (
        lines.filter("is_accepted AND NOT is_header")
        .selectExpr("*", f"{split_fields('line', verbatim_text)} AS cells")
        .selectExpr("*", f"try_cast({line_no_expr} AS bigint) AS stated")
        .selectExpr(
            *lineage_exprs,
            "IF(size(cells) = width, NULL, line) AS broken_line",
            *(
                f"{expr} AS {column}"
                for expr, column in zip(field_exprs, columns, strict=False)
            ),
        )
    )


def write_extract(df: DataFrame, location: Location, rows_per_file: int = 0) -> None:
    """Write `df` as a new extract of part files. A `rows_per_file` of 0 means no limit."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(str(location))


class ValidatedExtract:
    """An extract that has been read, cast and validated once, and is staged for loading.

    `days` holds the distinct dates of its valid rows, if the table is partitioned by day.
    """

    def __init__(self, validated_df: DataFrame, table: Table, source: Location):
        self.table = table
        self.source = source
        day_expr = table.day_column or "date(NULL)"
        self._staged = Staged(
            validated_df,
            rows_read="count(*)",
            rows_bad="count(violations)",
            days=f"collect_set(unix_date(IF(violations IS NULL, {day_expr}, NULL)))",
        )
        self.rows_read = self._staged.figures["rows_read"]
        self.rows_bad = self._staged.figures["rows_bad"]
        self.days = from_unix_days(self._staged.figures["days"])

    @classmethod
    def read(
        cls, location: Location, table: Table, legacy_encoding: str = LEGACY_ENCODING
    ) -> Self:
        """Validate the extract file or folder at `location`. A missing extract yields no rows."""
        if not location.exists():
            columns_ddl = ", ".join(
                f"{column} string" for column in table.delivered_columns
            )
            empty_df = from_records(
                location.spark, [], f"line_no bigint, {columns_ddl}"
            )
            return cls(validate_rows(empty_df, table), table, location)
        files = FolderText(scan_lines(location), location.parent, legacy_encoding)
        return cls.of_files(files, table, location, numbered_parts=location.is_folder())

    @classmethod
    def of_files(
        cls, files: TextFiles, table: Table, source: Location, **read_options: bool
    ) -> Self:
        """Validate files that are already open. `read_options` are passed to `read_fields`."""
        raw_df = read_fields(files, table, **read_options)
        return cls(
            validate_rows(raw_df, table, read_options.get("verbatim_text", False)),
            table,
            source,
        )

    def good_rows(self) -> DataFrame:
        """Return the typed rows that passed validation, with their source file and line number."""
        return good_rows(self._staged.rows)

    def violations(self) -> DataFrame:
        """Return one row per invalid field in the rejected rows."""
        return violations(self._staged.rows, self.table)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._staged.discard()
