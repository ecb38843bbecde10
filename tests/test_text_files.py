"""Tests for file decoding, line numbering and splitting. The corrupted content is synthetic."""

import re

import pytest

from ledgerloom.controls.deliveries import describe_files
from ledgerloom.functions.text import split_fields
from ledgerloom.sources.extracts import ValidatedExtract
from ledgerloom.sources.filesystem import Location
from ledgerloom.sources.listing import list_files
from ledgerloom.sources.packed_files import EXTRACT_FILES, unpack, with_packed_paths
from ledgerloom.sources.text_files import FolderText, PackedText, scan_lines
from ledgerloom.tables import SNAPSHOTS
from tests.support import to_multiset, make_df, jan, override_spark_conf

LONG_TEXT = "\n" * 70 + "".join(f"строка {n}\r\n" + "\n" * (n % 3) for n in range(60))
FILES = {
    "long.csv": LONG_TEXT.encode("utf-8-sig"),
    "legacy.csv": LONG_TEXT.encode("windows-1251"),
    "bad only at the end.csv": LONG_TEXT.encode() + b"\xff",
    "deep/marked+cut%20.csv": b"\xef\xbb\xbfhead\nlone\rreturn\n\xd0",
    "deep/unended.csv": b"head\r\nlast\r",
    "empty.csv": b"",
}


def read_expected_lines(files: dict) -> list[tuple]:
    lines = []
    for path, content in files.items():
        try:
            text = content.decode("utf-8-sig")
        except UnicodeDecodeError:
            text = content.decode("windows-1251", errors="replace")
        non_empty = [
            (n, line) for n, line in enumerate(re.split("\r?\n", text), 1) if line
        ]
        lines += [
            (path, n, line, n == non_empty[0][0], non_empty[0][1])
            for n, line in non_empty
        ]
    return lines


def collect_lines(source):
    columns = ("file_path", "line_no", "line", "is_header", "first_line")
    return to_multiset(source.lines("header AS first_line").select(*columns))


@pytest.mark.parametrize("split_bytes", ["53", "128m"])
def test_folder_lines_are_independent_of_input_split_size(spark, tmp_path, split_bytes):
    for path, content in FILES.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(content)
    root = Location(spark, tmp_path)
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        source = FolderText(scan_lines(root), root)
    assert collect_lines(source) == to_multiset(read_expected_lines(FILES))
    assert to_multiset(list_files(root)) == to_multiset(
        (path, len(content)) for path, content in FILES.items()
    )


def test_packed_lines_match_reference_reader(spark):
    source = PackedText(make_df(spark, EXTRACT_FILES, list(FILES.items())))
    assert collect_lines(source) == to_multiset(read_expected_lines(FILES))


def test_unpack_prevents_path_traversal_and_preserves_names(spark, tmp_path):
    paths = [
        "../escape.csv",
        "_hidden/.dot.csv",
        "a b+c%20:д.csv",
        "/x//%-%3A/a/b/c",
        "y/",
    ]
    folder = Location(spark, tmp_path / "with space")
    unpack(make_df(spark, EXTRACT_FILES, [(path, b"x") for path in paths]), folder)
    assert [entry.name for entry in tmp_path.iterdir()] == ["with space"]
    assert to_multiset(
        with_packed_paths(list_files(folder), "file_path")
    ) == to_multiset((p, 1) for p in paths)


def test_describe_files_handles_unusual_names_and_empty_files(spark, tmp_path):
    long_name = "ж" * 100
    files = {
        "empty.csv": b"",
        "archive/.csv": b"a\n1",
        f"{long_name}.csv": b"b",
        "c.CSV": b"",
    }
    folder = Location(spark, tmp_path / "delivery")
    unpack(make_df(spark, EXTRACT_FILES, list(files.items())), folder)
    assert to_multiset(
        with_packed_paths(describe_files(folder), "file_path", "table_name")
    ) == to_multiset(
        [
            ("empty.csv", "empty", True, "utf-8", 0, None, 0, 0),
            ("archive/.csv", "", False, "utf-8", 3, "a", 1, 0),
            (f"{long_name}.csv", long_name, True, "utf-8", 1, "b", 0, 0),
        ]
    )


def test_fields_are_split_and_unquoted(spark):
    expected = {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";"say ""yes""";""': ["a;b", 'say "yes"', ""],
        'ООО "Луч";"open;end': ['ООО "Луч"', '"open', "end"],
        '"' + 'x""' * 20_000 + '";y': ['x"' * 20_000, "y"],
    }
    lines_df = make_df(spark, "line string", [(line,) for line in expected])
    assert dict(lines_df.selectExpr("line", split_fields("line")).collect()) == expected


def test_columns_are_matched_by_header_name(spark, tmp_path):
    file = tmp_path / "ft_balance_f.csv"
    file.write_text(
        'note;Account_RK;"ON_DATE";account_rk\n;1;09.01.2018;2\n\nx;3;2018-01-09\n;N/A;soon;4\n'
    )
    with ValidatedExtract.read(Location(spark, file), SNAPSHOTS) as extract:
        assert (extract.rows_read, extract.rows_bad, extract.days) == (3, 2, [jan(9)])
        assert to_multiset(extract.good_rows()) == to_multiset(
            [(file.name, 2, jan(9), 1, None, None)]
        )
        assert to_multiset(
            extract.violations().drop("table_name", "file_path")
        ) == to_multiset(
            [
                (4, "*", "field_count", "x;3;2018-01-09"),
                (5, "account_rk", "missing", "N/A"),
                (5, "on_date", "unreadable", "soon"),
            ]
        )
