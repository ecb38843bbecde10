"""Export and read tables as semicolon-delimited UTF-8 CSV with a header row."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StructField, StructType

from ledgerloom.functions.fields import format_double, format_decimal
from ledgerloom.sources.extracts import CSV_OPTIONS, write_extract
from ledgerloom.sources.filesystem import Location, ScratchFolder

# Empty marker file that identifies a folder as an export.
_MARKER_FILE = "_LEDGERLOOM_EXPORT"


def export_csv(
    df: DataFrame, target: Location, exact: bool = True, in_parts: bool = False
) -> None:
    """Write `df` to `target`, with full-precision decimals if `exact`, else the nearest doubles.

    The output is a single file written by one task or, with `in_parts`, a folder written in
    parallel. It replaces a previous export of either kind, but never an unrelated folder.
    Only a file can be overwritten atomically; if either export is a folder, the previous one is
    kept alongside the new one as `_replaced-<id>`.
    """
    if target.is_folder() and not (target / _MARKER_FILE).exists():
        raise IsADirectoryError(f"{target} is a folder that no export wrote")
    formatter = format_decimal if exact else format_double
    columns = [
        f"{formatter(f'`{field.name}`') if _is_decimal(field) else f'`{field.name}`'}"
        f" AS `{field.name.lower()}`"
        for field in df.schema
    ]
    formatted_df = df.selectExpr(*columns)
    staging_folder = ScratchFolder(target.parent, "_export")
    try:
        write_extract(
            formatted_df if in_parts else formatted_df.repartition(1), staging_folder
        )
        if target.exists() and (in_parts or target.is_folder()):
            target.move_to(target.parent / f"_replaced-{uuid.uuid4().hex}")
        if in_parts:
            (staging_folder / _MARKER_FILE).overwrite(b"")
            staging_folder.move_to(target)
        else:
            staging_folder.hand_over(staging_folder.last_name("part-*"), target)
    finally:
        staging_folder.remove()


def read_export(location: Location, schema: StructType) -> DataFrame:
    """Read an unmodified export with a known schema. Fail on malformed rows or header mismatches."""
    reader = location.spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(str(location), mode="FAILFAST", enforceSchema=False)


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, for tools without an exact numeric type."""
    decimal_columns = [field.name for field in df.schema if _is_decimal(field)]
    return df.withColumns({name: df[name].cast("double") for name in decimal_columns})


def _is_decimal(field: StructField) -> bool:
    return isinstance(field.dataType, DecimalType)
