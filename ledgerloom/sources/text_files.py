"""Read decoded, numbered lines from text files with per-file encodings and headers.

Spark's CSV reader applies one encoding and one header to all files and doesn't expose source line
numbers. These readers fill both gaps, for files in a directory and files stored as table rows.
"""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import BYTE_ORDER_MARK, LEGACY_ENCODING, decode
from ledgerloom.operators.frames import broadcast_if_small, summarise
from ledgerloom.sources.filesystem import Location, limit_listing_parallelism

_RAW_LINE_COLUMNS = (
    "_metadata.file_path AS file_uri",
    "_metadata.file_size AS file_size",
    "_metadata.file_block_start AS block",
    "CAST(value AS binary) AS bytes",
)


class TextFiles(Protocol):
    """Interface for reading lines from a set of text files."""

    def lines(self, *metadata_exprs: str) -> DataFrame:
        """Return non-empty lines as `file_path`, `line_no` (1-based), `line` and `is_header`.

        `metadata_exprs` are additional aliased SQL expressions over a file's `header` line and
        `is_utf8`. They are evaluated per file, not per line.
        """


class FolderText:
    """Reads files from storage by input split, so multiple tasks can process a single file.

    A line's number, encoding and header depend on other splits of the same file, so a first pass
    aggregates metadata per split and the result is joined to a second scan. A micro-batch doesn't
    expose its input files, so streaming callers pass an upper bound as `file_count`.
    """

    def __init__(
        self,
        raw_lines: DataFrame,
        root: Location,
        legacy_encoding: str = LEGACY_ENCODING,
        file_count: int | None = None,
    ):
        self._root = root
        self._legacy_encoding = legacy_encoding
        self.file_count = file_count or len(raw_lines._jdf.inputFiles())
        # Spark sizes input splits by the number of cores available at planning time. Plan the
        # scan once here so that both passes see the same splits and row IDs.
        spark = raw_lines.sparkSession
        scan_rdd = raw_lines._jdf.rdd()
        scan_jdf = spark._jsparkSession.createDataFrame(
            scan_rdd, raw_lines._jdf.schema()
        )
        self._raw = DataFrame(scan_jdf, spark).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
        self._most_splits = self.file_count + scan_rdd.getNumPartitions()

    def lines(self, *metadata_exprs: str) -> DataFrame:
        splits_df = self._splits()
        metadata_df = splits_df.selectExpr("*", *metadata_exprs)
        metadata_columns = metadata_df.columns[len(splits_df.columns) :]
        lookup_df = broadcast_if_small(metadata_df.drop("header"), self._most_splits)
        return (
            self._raw.join(lookup_df, ["file_uri", "block"])
            .selectExpr("*", "row_id + shift AS line_no")
            .filter("bytes != X'' AND (bytes != X'0D' OR line_no <=> unended_line)")
            .selectExpr(
                "file_path",
                "line_no",
                f"{self._text('bytes', 'line_no')} AS line",
                "line_no <=> header_no AS is_header",
                *metadata_columns,
            )
        )

    def headers(self) -> DataFrame:
        """Return `file_path` and `header` for each file that has a non-empty line."""
        return self._splits().filter("block = 0").select("file_path", "header").dropna()

    def _splits(self) -> DataFrame:
        """Return each split's file metadata and `shift`, the offset from row ID to line number."""
        split_stats_df = summarise(
            self._raw,
            ["file_uri", "file_size", "block"],
            "count(*) AS lines",
            "sum(length(bytes) + 1) AS bytes_seen",
            "min(row_id) AS first_row",
            "bool_and(is_valid_utf8(CAST(bytes AS string))) AS is_valid",
            "min(struct(row_id, bytes)) FILTER (WHERE bytes NOT IN (X'', X'0D')) AS filled",
            "max(IF(bytes = X'0D', row_id, NULL)) AS last_lone_return",
        )
        file_window = "PARTITION BY file_uri"
        header_expr = "struct(filled.row_id + shift AS line_no, filled.bytes AS bytes)"
        # The line reader strips a leading BOM and doesn't report a missing trailing newline.
        # Infer both from file size minus bytes seen: a BOM adds 3, a missing newline subtracts 1.
        file_stats_df = split_stats_df.selectExpr(
            "*",
            f"sum(lines) OVER ({file_window} ORDER BY block) - lines - first_row + 1 AS shift",
            f"sum(lines) OVER ({file_window}) AS last_line",
            f"file_size - sum(bytes_seen) OVER ({file_window}) AS unexplained",
            f"min(is_valid) OVER ({file_window}) AS is_utf8",
        ).selectExpr(
            "file_uri",
            "block",
            "shift",
            "is_utf8",
            f"max(last_lone_return + shift) OVER ({file_window}) AS last_lone_return",
            f"{_relative_path_sql(_decode_uri_sql('file_uri'), self._root)} AS file_path",
            "unexplained > 0 AS has_mark",
            "IF(unexplained IN (-1, 2), last_line, NULL) AS unended_line",
            f"min(IF(filled IS NULL, NULL, {header_expr})) OVER ({file_window}) AS head",
        )
        trailing_cr_line = (
            "IF(last_lone_return = unended_line, struct(unended_line, X'0D'), NULL)"
        )
        fallback_header = (
            f"CAST({trailing_cr_line} AS struct<line_no: bigint, bytes: binary>)"
        )
        return file_stats_df.selectExpr(
            "* EXCEPT (head, last_lone_return)",
            f"coalesce(head, {fallback_header}) AS head",
        ).selectExpr(
            "* EXCEPT (head)",
            f"{self._text('head.bytes', 'head.line_no')} AS header",
            "head.line_no AS header_no",
        )

    def _text(self, content: str, line_no: str) -> str:
        ends_in_crlf = (
            f"endswith({content}, X'0D') AND {line_no} IS DISTINCT FROM unended_line"
        )
        stripped = f"IF({ends_in_crlf}, substr({content}, 1, length({content}) - 1), {content})"
        bom_is_data = f"has_mark AND NOT is_utf8 AND {line_no} = 1"
        line_bytes = (
            f"IF({bom_is_data}, concat({BYTE_ORDER_MARK}, {stripped}), {stripped})"
        )
        return decode(line_bytes, "is_utf8", self._legacy_encoding)


class PackedText:
    """Reads files stored as rows of `file_path` and `content`, rebalancing lines across tasks."""

    def __init__(self, files: DataFrame, legacy_encoding: str = LEGACY_ENCODING):
        self._files = files
        self._legacy_encoding = legacy_encoding

    def lines(self, *metadata_exprs: str) -> DataFrame:
        has_bom = f"is_utf8 AND startswith(content, {BYTE_ORDER_MARK})"
        body = f"IF({has_bom}, substr(content, 4), content)"
        text = decode(body, "is_utf8", self._legacy_encoding)
        parsed_df = (
            self._files.selectExpr(
                "*", "is_valid_utf8(CAST(content AS string)) AS is_utf8"
            )
            .selectExpr("file_path", "is_utf8", rf"split({text}, r'\r?\n') AS lines")
            .selectExpr("*", "get(array_remove(lines, ''), 0) AS header")
            .selectExpr(
                "file_path",
                "lines",
                "array_position(lines, header) AS header_no",
                *metadata_exprs,
            )
        )
        return (
            parsed_df.selectExpr(
                "* EXCEPT (lines)", "posexplode(lines) AS (offset, line)"
            )
            .filter("line != ''")
            .hint("rebalance")
            .selectExpr(
                "* EXCEPT (offset, header_no)",
                "offset + 1L AS line_no",
                "offset + 1L <=> header_no AS is_header",
            )
        )


def scan_lines(location: Location, name_pattern: str = "*") -> DataFrame:
    """Read raw lines for `FolderText` from a file or from matching files under a directory."""
    reader = location.spark.read.options(lineSep="\n", recursiveFileLookup=True)
    with limit_listing_parallelism(location.spark):
        return reader.text(str(location), pathGlobFilter=name_pattern).selectExpr(
            *_RAW_LINE_COLUMNS
        )


def stream_lines(folder: Location, files_per_batch: int) -> DataFrame:
    """Stream raw lines from `.csv` files arriving in `folder`. Files never span micro-batches."""
    reader = folder.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(
        str(folder), lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return lines.selectExpr(*_RAW_LINE_COLUMNS)


def _decode_uri_sql(uri: str) -> str:
    return f"url_decode(replace({uri}, '+', '%2B'))"


def _relative_path_sql(path: str, root: Location) -> str:
    absolute_path = f"regexp_replace({path}, '^[^/]*:(//[^/]*)?', '')"
    return f"substr({absolute_path}, {len(root.bare_path.rstrip('/')) + 2})"
