"""Profiling and change detection for a delivery before it is loaded."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.functions.fields import is_missing, parse_field
from ledgerloom.functions.literals import is_in_days
from ledgerloom.functions.money import total_sum
from ledgerloom.functions.text import LEGACY_ENCODING, UTF_8
from ledgerloom.operators.frames import (
    collect_distinct_days,
    from_records,
    summarise,
    union_all,
)
from ledgerloom.operators.merge import conflicting_keys
from ledgerloom.sources.filesystem import Location
from ledgerloom.sources.listing import list_files
from ledgerloom.sources.text_files import FolderText, scan_lines
from ledgerloom.tables import POSTINGS, Table


def describe_files(root: Location, legacy_encoding: str = LEGACY_ENCODING) -> DataFrame:
    """List each `.csv` file under `root` with its table name, encoding, header and size."""
    cyrillic_count_expr = r"length(regexp_replace(line, r'[^\x{400}-\x{4FF}]+', ''))"
    file_stats = summarise(
        FolderText(scan_lines(root, "*.csv"), root, legacy_encoding).lines(
            "is_utf8 AS all_utf8"
        ),
        ["file_path"],
        "min(all_utf8) AS all_utf8",
        "max(IF(is_header, line, NULL)) AS header",
        "count_if(NOT is_header) AS data_rows",
        f"sum({cyrillic_count_expr}) AS cyrillic_chars",
    )
    return (
        list_files(root)
        .filter("endswith(file_path, '.csv')")
        .join(file_stats, "file_path", "left")
        .selectExpr(
            "file_path",
            "regexp_extract(file_path, '([^/]*)[.]csv$') AS table_name",
            "NOT contains(file_path, '/') AS in_delivery",
            f"IF(NOT all_utf8, '{legacy_encoding}', '{UTF_8}') AS encoding",
            "size_bytes",
            "header",
            "coalesce(data_rows, 0) AS data_rows",
            "coalesce(cyrillic_chars, 0) AS cyrillic_chars",
        )
    )


def profile_columns(raw_df: DataFrame, table: Table) -> DataFrame:
    """Count missing, unparseable, parseable and distinct values per raw column in a single pass.

    Pre-aggregating by value avoids shuffling all of a column's values to one task.
    """
    fields = table.delivered_fields
    stack_args = ", ".join(
        f"'{field.name}', {field.name}, CAST({parse_field(field.name, field)} AS string)"
        for field in fields
    )
    value_counts = summarise(
        raw_df.selectExpr(
            f"stack({len(fields)}, {stack_args}) AS (column_name, text, value)"
        ),
        ["column_name", "value"],
        "count(*) AS cells",
        f"count_if(value IS NULL AND {is_missing('text')}) AS missing",
        "max(length(text)) AS max_length",
    )
    column_names_df = from_records(
        raw_df.sparkSession,
        [{"column_name": field.name} for field in fields],
        "column_name string",
    )
    return summarise(
        union_all([value_counts, column_names_df]),
        ["column_name"],
        "coalesce(sum(missing), 0) AS null_values",
        "coalesce(sum(cells - missing) FILTER (WHERE value IS NULL), 0) AS unreadable_values",
        "coalesce(sum(cells) FILTER (WHERE value IS NOT NULL), 0) AS readable_values",
        "count(value) AS distinct_values",
        "max(max_length) AS max_length",
    )


def find_key_conflicts(valid_df: DataFrame, table: Table) -> DataFrame:
    """Find duplicate keys with conflicting values in an extract, with their first and last lines.

    A strict load rejects these conflicts; other loads keep the row at `last_line_no`.
    """
    return conflicting_keys(
        valid_df,
        table.key,
        table.delivered_columns,
        "count(*) AS lines",
        "min(line_no) AS first_line_no",
        "max(line_no) AS last_line_no",
    ).selectExpr(
        f"'{table.name}' AS table_name",
        f"concat_ws(';', {', '.join(table.key)}) AS row_key",
        f"* EXCEPT ({', '.join(table.key)})",
    )


def build_change_feed(
    target_df: DataFrame, batch_df: DataFrame, table: Table
) -> DataFrame:
    """Preview a merge: label each batch key insert, update or unchanged, with changed columns."""
    value_columns = [
        column for column in table.delivered_columns if column not in table.key
    ]
    existing_df = target_df.selectExpr(
        *table.key, f"struct({', '.join(value_columns)}) AS stored"
    )
    diff_exprs = ", ".join(
        f"IF({name} <=> stored.{name}, NULL, '{name}')" for name in value_columns
    )
    return (
        batch_df.join(existing_df, list(table.key), "left")
        .selectExpr(
            "*", f"IF(stored IS NULL, NULL, concat_ws(',', {diff_exprs})) AS differing"
        )
        .selectExpr(
            *table.key,
            "line_no",
            "CASE WHEN differing IS NULL THEN 'insert' WHEN differing = '' THEN 'unchanged'"
            " ELSE 'update' END AS change_type",
            "nullif(differing, '') AS changed_columns",
        )
    )


def compute_refresh_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the postings kept, removed and added per day when `new_df` replaces `old_df`.

    Duplicates are counted rather than joined, so each distinct posting produces only one row.
    """
    combined = union_all(
        [
            old_df.selectExpr(*POSTINGS.columns, "1 AS old", "0 AS new"),
            new_df.selectExpr(*POSTINGS.columns, "0 AS old", "1 AS new"),
        ]
    )
    posting_counts = summarise(
        combined, POSTINGS.columns, "sum(old) AS old", "sum(new) AS new"
    )
    count_delta_expr = "CAST(new - old AS decimal(14,0))"
    return summarise(
        posting_counts,
        ["oper_date"],
        "sum(least(old, new)) AS kept_rows",
        "sum(greatest(old - new, 0)) AS removed_rows",
        "sum(greatest(new - old, 0)) AS added_rows",
        f"{total_sum(f'debet_amount * {count_delta_expr}')} AS debet_change",
        f"{total_sum(f'credit_amount * {count_delta_expr}')} AS credit_change",
    )


def find_changed_days(old_df: DataFrame, new_df: DataFrame) -> set[date]:
    """Return the dates on which two sets of postings differ.

    A daily checksum mismatch confirms a change without shuffling the postings. Matching checksums
    could be collisions, so those days are compared row by row.
    """

    def compute_checksums(postings: DataFrame, sign: int) -> DataFrame:
        checksum_expr = (
            f"{sign} * CAST(xxhash64({', '.join(POSTINGS.columns)}) AS decimal(20,0))"
        )
        return postings.selectExpr("oper_date", f"{checksum_expr} AS checksum")

    checksums = union_all([compute_checksums(old_df, -1), compute_checksums(new_df, 1)])
    checksum_diff = summarise(checksums, ["oper_date"], "sum(checksum) AS difference")
    mismatched_days = collect_distinct_days(
        checksum_diff.filter("difference != 0"), "oper_date"
    )
    recheck_condition = f"NOT ({is_in_days('oper_date', mismatched_days)})"
    row_diff = compute_refresh_diff(
        old_df.filter(recheck_condition), new_df.filter(recheck_condition)
    )
    return {
        *mismatched_days,
        *collect_distinct_days(
            row_diff.filter("removed_rows + added_rows > 0"), "oper_date"
        ),
    }
