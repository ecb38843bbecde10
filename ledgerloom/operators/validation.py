"""Parse raw text rows and validate them against their table's schema."""

from pyspark.sql import DataFrame

from ledgerloom.functions.fields import first_violated_rule, parse_field
from ledgerloom.functions.literals import string_literal
from ledgerloom.operators.amounts import pack_decimals, unpacked
from ledgerloom.operators.merge import latest_per_key
from ledgerloom.tables import Field, Table

LINEAGE_COLUMNS = ("file_path", "line_no")


def validate_rows(
    raw_df: DataFrame, table: Table, verbatim_text: bool = False
) -> DataFrame:
    """Return each row's lineage, typed columns and `violations`, which is null for a valid row.

    `raw_df` has `line_no` and the table's delivered columns as strings, and may have `file_path`
    and `broken_line`. With `verbatim_text`, null markers in string columns are kept as literal text.
    """
    fields = table.delivered_fields
    column_names = table.delivered_columns

    def column_or_null(column: str) -> str:
        return (
            column if column in raw_df.columns else f"CAST(NULL AS string) AS {column}"
        )

    def build_value_expr(field: Field) -> str:
        is_verbatim = verbatim_text and field.type == "string"
        return (
            field.name
            if is_verbatim
            else f"{parse_field(field.name, field)} AS {field.name}"
        )

    def build_violation_expr(column: str, rule: str, raw_value: str) -> str:
        return f"named_struct('column_name', '{column}', 'rule', {rule}, 'raw_value', {raw_value})"

    field_violations = ", ".join(
        build_violation_expr(name, f"{name}_rule", f"{name}_text")
        for name in column_names
    )
    line_violation = build_violation_expr("*", "'field_count'", "broken_line")
    first_failed_rule = (
        f"coalesce({', '.join(f'{name}_rule' for name in column_names)})"
    )
    return (
        raw_df.selectExpr(
            column_or_null("file_path"),
            "line_no",
            column_or_null("broken_line"),
            *(f"{name} AS {name}_text" for name in column_names),
            *map(build_value_expr, fields),
        )
        .selectExpr(
            "*",
            *(
                f"{first_violated_rule(f'{f.name}_text', f.name, f)} AS {f.name}_rule"
                for f in fields
            ),
        )
        .selectExpr(
            *LINEAGE_COLUMNS,
            *column_names,
            f"CASE WHEN broken_line IS NOT NULL THEN array({line_violation})"
            f" WHEN {first_failed_rule} IS NOT NULL"
            f" THEN filter(array({field_violations}), found -> found.rule IS NOT NULL) END AS violations",
        )
    )


def good_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows without violations, including their lineage columns.

    Filters with a generator because predicate pushdown would move a `where` below the parsing
    projection and evaluate every parse expression again.
    """
    columns = ", ".join(
        column for column in validated_df.columns if column != "violations"
    )
    return validated_df.selectExpr(
        f"inline(IF(violations IS NULL, array(struct({columns})), NULL))"
    )


def violations(validated_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per invalid field, with its lineage, `column_name`, `rule` and `raw_value`."""
    table_name_expr = f"{string_literal(table.name)} AS table_name"
    return validated_df.selectExpr(
        table_name_expr, *LINEAGE_COLUMNS, "inline(coalesce(violations, array()))"
    )


def deduplicate_rows(valid_df: DataFrame, table: Table) -> DataFrame:
    """Return the last row per key with its lineage, or the distinct rows if the table has no key."""
    if table.key:
        return latest_per_key(valid_df, table.key, LINEAGE_COLUMNS)
    return unpacked(pack_decimals(valid_df.select(*table.delivered_columns)).distinct())
