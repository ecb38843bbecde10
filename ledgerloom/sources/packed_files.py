"""Deliveries stored as tables: one row per file, or large extracts split into string columns."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.filesystem import Location
from ledgerloom.tables import ACCOUNTS, POSTINGS, SNAPSHOTS, Field, Table

_FILE_FIELDS = (Field("file_path", "string"), Field("content", "binary"))
EXTRACT_FILES = Table("landing", "extract_files", _FILE_FIELDS)
REPORT_FILES = Table("landing", "report_files", _FILE_FIELDS)


class PackedDelivery(NamedTuple):
    """A delivery with one raw string table per large extract and a `files` table of whole files."""

    raw_tables: dict[Table, Table]
    files: Table


def _build_raw_tables(prefix: str) -> dict[Table, Table]:
    def build_raw_table(name: str, target: Table) -> Table:
        string_fields = (Field(column, "string") for column in target.delivered_columns)
        return Table(
            "landing", f"{prefix}_{name}", (*string_fields, Field("line_no", "bigint"))
        )

    names = {POSTINGS: "posting", SNAPSHOTS: "balance", ACCOUNTS: "account"}
    return {target: build_raw_table(name, target) for target, name in names.items()}


RAW_TABLES = _build_raw_tables("raw")
JANUARY_DELIVERY = PackedDelivery(RAW_TABLES, EXTRACT_FILES)
FEBRUARY_DELIVERY = PackedDelivery(
    _build_raw_tables("next"), EXTRACT_FILES.clone("next_files")
)

# Used by `unpack` to escape characters unsupported in Hadoop paths and to prefix hidden names.
_ESCAPES = {"%": "%25", ":": "%3A", "\0": "%00"}
_UNHIDE_PREFIX = "%-"


def unpack(files: DataFrame, folder: Location) -> None:
    """Write each row's `content` to its `file_path` under a new folder, from the executors.

    Names and extensions are preserved apart from escaping. Path segments that are empty or start
    with a dot or underscore are prefixed, to prevent path traversal and avoid hidden files.
    """
    if folder.exists():
        raise FileExistsError(str(folder))
    folder.make_folder()
    uri = folder.arrow_uri

    def write_files(rows) -> None:
        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(uri)
        for path, content in rows:
            target = f"{root}/{path}"
            fs.create_dir(target.rpartition("/")[0])
            with fs.open_output_stream(target, compression=None) as stream:
                stream.write(content)

    path = F.col("file_path")
    for character, escape in _ESCAPES.items():
        path = F.replace(path, F.lit(character), F.lit(escape))
    sanitized_path = F.regexp_replace(path, r"(?<![^/])(?=[._/]|\z)", _UNHIDE_PREFIX)
    files.select(sanitized_path, "content").foreachPartition(write_files)


def with_packed_paths(df: DataFrame, *columns: str) -> DataFrame:
    """Restore the original paths or filenames in `columns` by reversing the escaping in `unpack`."""
    for column in columns:
        path = F.replace(column, F.lit(_UNHIDE_PREFIX))
        for character, escape in reversed(_ESCAPES.items()):
            path = F.replace(path, F.lit(escape), F.lit(character))
        df = df.withColumn(column, path)
    return df
